"""Tests for mapping job titles to roles."""

from pyspark.sql import functions as F

from tests.helpers import (
    collect_single_row,
    make_posting,
    postings,
    collect_rows,
    table,
)
from vacantia.models.roles import fit_roles, role_accuracy
from vacantia.operators.titles import UNCLASSIFIED, role_market, with_roles
from vacantia.plans import roles
from vacantia.sources.datasets import read_title_labels


def test_extracts_role_and_seniority_in_three_languages(spark):
    cases = {
        "Técnico/a de Selección Senior - Operaciones Ref. 84751": (
            "recruiter",
            "senior",
        ),
        "Lead Recruiter Customer Care 🚀": ("recruiter", "lead"),
        "CHARGÉE DE RECRUTEMENT (H/F) en stage": ("recruiter", "intern"),
        "Ingeniera de Datos Jr.": ("data engineer", "junior"),
        "Inge\u0301nieur(e) donne\u0301es confirméH/F": ("data engineer", "senior"),
        "Programadora web": ("web developer", "unstated"),
        "Consultor DPO": ("data protection consultant", "unstated"),
        "Delegada de Protección de Datos": ("data protection officer", "unstated"),
        "DPO - Data Quality": ("data protection officer", "unstated"),
        "Risk Consultant, Tax": ("risk consultant", "unstated"),
        "Consultor/a de Riesgos - Fiscalidad": ("risk consultant", "unstated"),
        "Abogada": ("lawyer", "unstated"),
        "Paralegal - reports to the Legal Counsel": ("paralegal", "unstated"),
        "Auditeur logistique_H/F": ("logistics auditor", "unstated"),
        "Internal Leadership Coach": (UNCLASSIFIED, "unstated"),
        "": (UNCLASSIFIED, "unstated"),
        None: (UNCLASSIFIED, "unstated"),
    }
    titles = table(spark, "title string", [(title,) for title in cases])
    actual = collect_rows(with_roles(titles), "title", "role", "seniority")
    assert {title: (role, seniority) for title, role, seniority in actual} == cases


def test_long_and_feminine_forms_map_to_same_role(spark):
    cases = {
        "hr manager": ["Human Resources Manager", "Responsable de Recursos Humanos"],
        "ai engineer": [
            "Artificial Intelligence Engineer",
            "Ingénieure intelligence artificielle",
        ],
        "security analyst": ["Cybersecurity Analyst", "Analista de Ciberseguridad"],
        "hr director": ["Head of HR", "Directrice des ressources humaines"],
        "hr business partner": ["HR Business Partner"],
        "product manager": ["Product Owner", "Jefa de Producto"],
        "web developer": ["Développeuse web"],
        "quality technician": ["Technicienne qualité"],
        "head chef": ["Chef de cuisine"],
    }
    expected = {title: role for role, titles in cases.items() for title in titles}
    titles = table(spark, "title string", [(title,) for title in expected])
    assert dict(collect_rows(with_roles(titles), "title", "role")) == expected


def test_role_accuracy_on_held_out_labels(spark, data_folder):
    labels = read_title_labels(spark, data_folder("sf0.01"))
    metrics = collect_single_row(role_accuracy(labels, fit_roles(labels)))
    assert metrics["held_out_titles"] > 400
    assert metrics["lexicon_accuracy"] > 0.6 and metrics["model_accuracy"] > 0.85


def test_matches_role_at_end_of_very_long_title(spark):
    titles = table(spark, "title string", [("- de " * 10_000 + "Tesorero",)])
    assert collect_rows(with_roles(titles), "role") == [("treasurer",)]


def test_accepts_custom_lexicon(spark):
    titles = table(spark, "title string", [("Panadero/a",), ("Recruiter",)])
    result_df = with_roles(
        titles, occupations={"baker": ["panadero"]}, fields={}, fixed_roles={}
    )
    assert collect_rows(result_df, "role") == [("baker",), (UNCLASSIFIED,)]


def test_role_market_excludes_duplicates_and_test_records(spark):
    df = postings(
        spark,
        make_posting(1, title="Data Analyst", salary_min=30000.0),
        make_posting(1, title="Data Analyst", salary_min=30000.0),
        make_posting(2, title="Analista de datos", salary_min=50000.0),
        make_posting(3, title="Analyste de données", salary_min=20.0),
        make_posting(4, title="ANALISTA DE DATOS"),
        make_posting(5, title="Data analyst job for testing", salary_min=99000.0),
    )
    assert collect_rows(role_market(df)) == [
        ("data analyst", "unstated", 4, 75.0, 40000.0, 30000.0)
    ]


def test_nearly_all_postings_are_classified(spark, data_folder):
    titles = roles.title_normalisation(spark, data_folder("sf0.01"))
    coverage = F.sum(F.when(F.col("role") != UNCLASSIFIED, F.col("postings"))) / F.sum(
        "postings"
    )
    assert titles.agg(coverage).first()[0] > 0.97
