"""The two vocabularies that label a posting: tracked skills and ordered role rules.

Both are plain data so that callers can pass their own lists to the operators; these are
the defaults every operator uses.
"""

from __future__ import annotations

# The 42 tracked skills, in the order a posting's skill list is reported.
SKILLS: tuple[str, ...] = (
    "python", "sql", "spark", "kafka", "airflow", "dbt", "aws", "gcp", "azure",
    "docker", "kubernetes", "terraform", "pandas", "numpy", "scikit-learn",
    "tensorflow", "pytorch", "react", "typescript", "javascript", "java",
    "scala", "go", "rust", "postgres", "mysql", "mongodb", "redis", "elasticsearch",
    "fastapi", "django", "flask", "node", "graphql", "tableau", "power bi",
    "looker", "snowflake", "databricks", "mlflow", "pyspark", "hadoop",
)

# Role rules, tried in order against the lower-cased title; the first match wins.
# Each pattern is an unanchored regular expression searched anywhere in the title.
ROLE_RULES: tuple[tuple[str, str], ...] = (
    ("data engineer", r"data engineer|data engineering"),
    ("ml engineer", r"machine learning|ml engineer|mlops|ai engineer"),
    ("data scientist", r"data scientist|data science"),
    ("data analyst", r"data analyst|business analyst|analytics"),
    ("backend engineer", r"backend|back.end|software engineer|swe"),
    ("frontend engineer", r"frontend|front.end|ui engineer"),
    ("devops", r"devops|platform engineer|sre|infrastructure"),
    ("fullstack", r"full.?stack"),
)

# Label of a title that matches no rule.
OTHER_ROLE = "other"

# All role labels, in rule order, then the fallback.
ROLES: tuple[str, ...] = tuple(role for role, _ in ROLE_RULES) + (OTHER_ROLE,)


def role_column_name(role: str) -> str:
    """Column name of a role in pivoted output: spaces become underscores."""
    return role.replace(" ", "_")
