"""Job title lexicon mapping canonical English terms to their Spanish and French variants.

The English term always matches too. Phrases are normalised in the same way as titles, so matching
ignores accents, gender suffixes, plurals and stop words.
"""

# Most roles combine an occupation and a field, such as "data analyst" for "analista de datos".
OCCUPATIONS = {
    "administrator": ("administrador", "administrateur"),
    "adviser": ("asesor", "conseiller", "advisor"),
    "analyst": ("analista", "analyste"),
    "architect": ("arquitecto", "architecte"),
    "assistant": ("auxiliar", "asistente"),
    "auditor": ("auditeur",),
    "consultant": ("consultor",),
    "coordinator": ("coordinador", "coordinateur"),
    "developer": (
        "desarrollador",
        "programador",
        "développeur",
        "programmeur",
        "programmer",
    ),
    "director": ("directeur", "head"),
    "engineer": ("ingeniero", "ingénieur"),
    "lawyer": ("abogado", "letrado", "avocat", "attorney", "solicitor"),
    "manager": ("gerente", "jefe", "responsable", "chef"),
    "officer": ("gestor", "oficial", "delegado", "gestionnaire", "chargé", "délégué"),
    "scientist": ("científico", "scientifique"),
    "specialist": ("especialista", "spécialiste", "expert"),
    "steward": ("custodio",),
    "technician": ("técnico", "technicien"),
}

FIELDS = {
    "ai": (
        "ia",
        "artificial intelligence",
        "inteligencia artificial",
        "intelligence artificielle",
        "machine learning",
    ),
    "backend": ("back end",),
    "billing": ("facturación", "facturation"),
    "business": ("negocio", "métier"),
    "cloud": (),
    "compliance": ("cumplimiento", "conformité"),
    "corporate": ("mercantil", "mercantilista", "affaires"),
    "customer": ("cliente", "clientèle"),
    "data": ("datos", "données"),
    "data governance": (
        "gobernanza de datos",
        "gobierno del dato",
        "gouvernance des données",
    ),
    "data protection": (
        "protección de datos",
        "protection des données",
        "gdpr",
        "rgpd",
        "dpo",
    ),
    "database": ("bases de datos", "bases de données"),
    "employment": (
        "labour",
        "laboral",
        "laboralista",
        "droit du travail",
        "droit social",
    ),
    "export": ("exportación",),
    "financial": ("financiero", "financier", "finance"),
    "functional": ("funcional", "fonctionnel"),
    "hr": ("human resources", "rrhh", "recursos humanos", "rh", "ressources humaines"),
    "legal": ("jurídico", "juridique"),
    "logistics": ("logística", "logistique"),
    "mobile": ("móvil", "aplicaciones móviles"),
    "payroll": ("nóminas", "paie"),
    "people": ("personas",),
    "process": ("procesos", "processus"),
    "procurement": ("purchasing", "compras", "achats"),
    "product": ("producto", "produit"),
    "project": ("proyecto", "projet"),
    "quality": ("calidad", "qualité"),
    "rewards": ("compensation", "compensación", "retribución", "rémunération"),
    "risk": ("riesgos", "risques"),
    "sales": ("ventas", "comercial", "commercial"),
    "security": (
        "cybersecurity",
        "seguridad",
        "ciberseguridad",
        "sécurité",
        "cybersécurité",
    ),
    "software": ("logiciel",),
    "strategy": ("estrategia", "stratégie"),
    "support": ("soporte",),
    "systems": ("sistemas", "systèmes"),
    "talent": ("talento", "talents", "recrutement"),
    "tax": ("fiscal", "fiscalidad"),
    "training": ("formación", "formation"),
    "web": (),
}

# Roles whose names do not translate word by word.
FIXED_ROLES = {
    "account manager": (
        "gestor de cuentas",
        "ejecutivo de cuentas",
        "responsable de comptes",
    ),
    "accountant": ("contable", "comptable"),
    "area manager": ("responsable de zona", "responsable de secteur"),
    "biostatistician": ("bioestadístico", "biostatisticien"),
    "buyer": ("comprador", "acheteur"),
    "data protection officer": ("dpo", "dpd"),
    "database administrator": ("dba",),
    "head chef": ("jefe de cocina", "chef de cuisine"),
    "hr business partner": ("hrbp", "business partner rrhh", "business partner rh"),
    "legal counsel": ("asesor jurídico", "conseiller juridique", "juriste"),
    "paralegal": ("legal assistant", "auxiliar jurídico", "assistant juridique"),
    "product manager": ("product owner", "propietario de producto"),
    "project manager": ("chargé de projet",),
    "recruiter": (
        "técnico de selección",
        "reclutador",
        "chargé de recrutement",
        "recruteur",
    ),
    "software tester": ("tester", "probador", "testeur", "qa engineer"),
    "training officer": ("técnico de formación",),
    "treasurer": ("tesorero", "trésorier"),
}

# Seniority keywords, without accents. The first matching level takes precedence.
SENIORITY_WORDS = {
    "intern": (
        "intern",
        "trainee",
        "becario",
        "becaria",
        "practicas",
        "stage",
        "stagiaire",
    ),
    "lead": ("lead", "lider", "principal"),
    "senior": (
        "senior",
        "sr",
        "snr",
        "confirme",
        "confirmee",
        "experimente",
        "experimentee",
    ),
    "junior": ("junior", "jr", "graduate", "debutant", "debutante"),
}

# Articles and prepositions ignored when matching titles.
STOP_WORDS = ("a", "d", "de", "del", "des", "du", "en", "l", "la", "of", "the")
