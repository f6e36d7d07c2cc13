"""PII type definitions and weak-supervision labeling functions.

Each PII type has a high-recall regex that extracts candidate spans. A labeling function reads a
candidate's ``kind, value, before, after`` columns and votes 1 (PII), -1 (not PII) or 0 (abstain).
Votes may be noisy; ``pii`` learns the reliability of each labeling function.

Patterns use possessive quantifiers and start only at viable match positions, so they run in linear
time and constant stack space on any input.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# PII gazetteers: common given names and surnames, email providers, and well-known API key prefixes.
GIVEN_NAMES = """
    Alice Ana Andrew Anna Antonio Barbara Camille Carlos Carmen Catherine Charles Claire Daniel
    David Elizabeth Emily Emma Francisco George Hans Isabel Jacques James Jane Javier Jean Jennifer
    Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Luis Lukas Manuel Maria
    María Marie Mary Matthew Michael Michel Monika Nathalie Nicolas Patricia Paul Peter Petra
    Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()
SURNAMES = """
    Becker Bernard Brown Davis Dubois Dupont Durand Fernández Fischer García González Hoffmann
    Johnson Jones Laurent Leroy López Martin Martínez Meyer Miller Moore Moreau Müller Pérez Petit
    Rodríguez Sánchez Schmidt Schneider Smith Taylor Wagner Weber Williams Wilson
""".split()
MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo".split()
)
KEY_PREFIXES = "AIza AKIA ASIA ghp_ gho_ glpat- sk-live- sk_live_ xoxb- xoxp-".split()

# Non-PII gazetteers: institution and place names, role mailboxes, and placeholder secrets.
INSTITUTIONS = """
    Airport Avenue Bridge College Company Foundation Hospital Inc Institute Library License Ltd
    Museum Park School Square Station Street University
""".split()
ROLE_MAILBOXES = (
    "admin contact info no-reply noreply postmaster sales support webmaster".split()
)
PLACEHOLDERS = (
    "changeme example none null password placeholder required secret xxx your".split()
)

# Context keywords indicating that the following number or name is not PII.
NON_PII_KEYWORDS = """
    article build checksum commit hash invoice isbn md5 model order release revision saint serial
    sha1 sha256 sku tracking version
""".split()
_TITLES = "Mr Mrs Ms Dr Prof Herr Frau Mme Sr Sra".split()
_SECRET_NAMES = "password passwd pwd secret token key".split()


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(words)})"


_CAPITALISED_WORD = r"\p{Lu}\p{Ll}++"
_LOCAL_PART = r"[A-Za-z0-9._%+-]"


@dataclass(frozen=True)
class PiiType:
    """Regular expressions for detecting one type of PII.

    ``pattern`` extracts candidate spans and runs only on texts matching the ``needs`` prefilter.
    The other patterns are applied to the candidate value: ``typical`` and ``odd`` match expected
    and atypical formats, while ``known`` and ``harmless`` match PII and non-PII gazetteer entries.
    ``cues`` lists context keywords that tend to precede this type.
    """

    name: str
    needs: str
    pattern: str
    typical: str
    cues: str
    odd: str | None = None
    known: str | None = None
    harmless: str | None = None


PII_TYPES = (
    PiiType(
        "email",
        needs="@",
        pattern=rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        typical=r"^[A-Za-z0-9].*\.[A-Za-z]{2,}$",
        odd=r"\.[0-9]+$",
        known=rf"(?i)@{_regex_alternation(MAIL_PROVIDERS)}[0-9]*\.",
        harmless=rf"(?i)^{_regex_alternation(ROLE_MAILBOXES)}@",
        cues="contact correo courriel email mail write",
    ),
    PiiType(
        "ip",
        needs="[0-9]",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        typical=r"^[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}$",
        odd=r"[0-9]{4}|[3-9][0-9]{2}",
        harmless=r"^(?:0|10|127|192\.168|255)\.",
        cues="address client host ip login server",
    ),
    PiiType(
        "card",
        needs="[0-9]",
        pattern=r"[0-9](?:[\x20-]?+[0-9]){11,}+",
        typical=r"^(?:[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?:\x20|$))++$",
        odd=r"^[0-9]{1,3}[\x20-]|^[0-9]{12,14}$|[0-9]{20}",
        known=r"^(?:4[0-9]|5[1-5]|3[47]|6[05])(?:[\x20-]?[0-9]){13,14}$",
        harmless=r"^97[89](?:[\x20-]?[0-9]){10}$|^([0-9])(?:[\x20-]?+\1)++$",
        cues="amex card carte credit karte kreditkarte mastercard tarjeta visa",
    ),
    PiiType(
        "phone",
        needs=r"\+",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        typical=r"^\+[1-9](?:[\x20().-]{0,2}[0-9]){7,14}$",
        odd=r"^.{0,7}$|^\+[0-9]+\.[0-9]+$",
        known=r"^\+(?:1|33|34|44|49)[\x20(-]",
        cues="call fax mobile móvil phone tel telefon teléfono téléphone",
    ),
    PiiType(
        "local_phone",
        needs="[0-9]",
        pattern=r"(?<![0-9.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9-])",
        typical=r"^\(?[2-9]",
        harmless=r"^\(?8(?:00|77|88)",
        cues="call fax mobile móvil phone tel telefon teléfono téléphone",
    ),
    PiiType(
        "national_id",
        needs="[0-9]",
        pattern=r"(?<![\w-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{8}[A-Z])(?![\w-])",
        typical=r"^[0-8][0-9]{2}-|[A-Z]$",
        odd=r"^(?:000|666|9[0-9]{2})-|-00-|-0000$",
        cues="dni id nif security ssn",
    ),
    PiiType(
        "iban",
        needs="[0-9]",
        pattern=r"(?<!\w)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[0-9]{1,3})?(?!\w)",
        typical=r"^[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}[0-9\x20]{7}",
        odd=r"^.{10}.*[A-Z]{3}",
        known=r"^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PT)",
        cues="account bank compte cuenta iban konto",
    ),
    PiiType(
        "secret",
        needs=r"[0-9=:_-]|AKIA|ASIA",
        pattern=(
            r"""(?<![^\s"'=:(])(?=[^\s"']{6})(?:"""
            rf"{_regex_alternation(KEY_PREFIXES)}[\w-]{{16,}}+|(?=[\w-]{{32}})(?=[A-Za-z_-]*+[0-9])[\w-]++"
            r"""|(?<=[=:]|[=:][\x20"']|[=:]\x20["'])"""
            rf"""(?<=(?i:{_regex_alternation(_SECRET_NAMES)})["']?\x20?[=:]\x20?["']?)[^\s"']++)"""
        ),
        typical=r"^(?![0-9a-f]{32,}+$)(?=.*[0-9])(?=.*[A-Za-z])|^[A-Z]{20}$",
        odd=r"^\p{L}?\p{Ll}++[.,;]?$|^[$<{%]",
        known=f"^{_regex_alternation(KEY_PREFIXES)}",
        harmless=rf"(?i)^(?:{_regex_alternation(PLACEHOLDERS)}|\*\*\*)",
        cues=" ".join([*_SECRET_NAMES, "authorization", "bearer"]),
    ),
    PiiType(
        "person",
        needs=r"\p{Lu}",
        pattern=(
            rf"(?={_CAPITALISED_WORD})(?<!\p{{L}})"
            rf"(?:(?=\S++\x20\p{{Lu}}){_regex_alternation(GIVEN_NAMES)}\x20|(?<={_regex_alternation(_TITLES)}\.?\x20))"
            rf"{_CAPITALISED_WORD}(?:[\x20-]{_CAPITALISED_WORD})?"
        ),
        typical=rf"^{_CAPITALISED_WORD}\x20{_CAPITALISED_WORD}$",
        known=rf"(?:^|\x20){_regex_alternation(SURNAMES)}$",
        harmless=rf"(?:^|\x20){_regex_alternation(INSTITUTIONS)}(?:\x20|$)",
        cues=" ".join(
            [*_TITLES, "author", "contact", "dear", "name", "patient", "signed"]
        ),
    ),
)


def passes_validation() -> Column:
    """Return whether a candidate passes validation for its type, or null if the type has none.

    Valid candidates are treated as PII regardless of the votes: any email address, an IP address
    with octets up to 255, 12 to 19 digits with a valid Luhn checksum, or a phone number of 9 to 15
    digits.
    """
    digits = F.regexp_replace("value", "[^0-9]", "")
    octet = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(?![0-9])"
    return _select_by_kind(
        {
            "email": F.lit(True),
            "ip": F.col("value").rlike(rf"^(?>{octet})(?:\.(?>{octet})){{3}}$"),
            "card": F.when(
                F.length(digits).between(12, 19), _passes_luhn(digits)
            ).otherwise(False),
            "phone": F.length(digits).between(9, 15),
        }
    )


def labeler_votes() -> dict[str, Column]:
    """Return the vote expression for each labeling function, keyed by name."""
    value, before = F.col("value"), F.col("before")

    def matches_pattern(field: str) -> Column:
        patterns = {pii_type.name: getattr(pii_type, field) for pii_type in PII_TYPES}
        return _select_by_kind(
            {
                name: value.rlike(pattern)
                for name, pattern in patterns.items()
                if pattern
            }
        )

    def build_cue_regex(cues: Iterable[str], max_gap: int) -> str:
        return rf"(?ius)(?<!\p{{L}}){_regex_alternation(cues)}(?!\p{{L}}).{{0,{max_gap}}}\z"

    has_cue = _select_by_kind(
        {
            pii_type.name: before.rlike(build_cue_regex(pii_type.cues.split(), 20))
            for pii_type in PII_TYPES
        }
    )
    inside_word = before.rlike(r"[\p{L}/]\z|[0-9][.,]\z") | F.col("after").rlike(
        r"^[\p{L}/]"
    )
    return {
        "regex_form": _vote(matches_pattern("typical"), matches_pattern("odd")),
        "regex_check": _vote(passes_validation(), F.lit(False)),
        "gazetteer": _vote(matches_pattern("known"), matches_pattern("harmless")),
        "context_cue": _vote(
            has_cue, before.rlike(build_cue_regex(NON_PII_KEYWORDS, 10))
        ),
        "context_boundary": _vote(F.lit(False), inside_word),
    }


def candidate_features() -> dict[str, Column]:
    """Return non-voting candidate features, whose weights are learned by the final classifier."""
    value = F.col("value")
    return {
        "is_short": F.length(value) < 10,
        "is_long": F.length(value) > 24,
        "has_space": value.contains(" "),
        "follows_label": F.col("before").rlike(r"""[=:]\x20?["']?\z"""),
    }


def _vote(is_pii: Column, is_non_pii: Column) -> Column:
    return F.when(is_non_pii, -1).when(is_pii, 1).otherwise(0)


def _select_by_kind(exprs_by_kind: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == name, expr) for name, expr in exprs_by_kind.items())
    )


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_term(digit: Column, index_from_right: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index_from_right % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(digits), ""), to_luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
