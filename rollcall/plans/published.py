"""Views of a warehouse in Spark's catalog, for sessions that know nothing of its folders.

Each raw table has a view over its current Parquet folders, and the four models are
views over those. The warehouse keeps the names of the databases that show it, so
whichever job writes a table also points its view to the new folders.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from rollcall.functions.columns import ISO_DATE
from rollcall.operators.models import COUNT_COLUMNS, VOTE_COLUMNS

RAW_TABLES = ("raw_terms", "raw_members", "raw_votes", "raw_ballots")

_COUNT = "CASE WHEN {0} RLIKE '^[+-]?[0-9]+$' THEN try_cast({0} AS INT) END AS {0}"


def _day(column: str) -> str:
    """SQL for a day written YYYY-MM-DD; any other text fails the query, as in the terms model."""
    day = f"CAST(try_to_timestamp({column}, 'yyyy-MM-dd') AS DATE)"
    return (f"CASE WHEN {column} IS NULL THEN NULL WHEN {column} RLIKE '{ISO_DATE}' AND {day} IS NOT NULL THEN {day} "
            f"ELSE CAST(raise_error(concat('not a valid date: ', {column})) AS DATE) END")


#: The models, over views raw_* of the database db.
MODELS = {
    "terms": f"SELECT term_id, term_name, {_day('start_date')} AS start_date, {_day("nullif(end_date, '')")} AS end_date" " FROM {db}.raw_terms",
    "members": """
        SELECT member_id, first_name || ' ' || last_name AS member_name, gender, max(bio_url) AS bio_url
        FROM {db}.raw_members GROUP BY member_id, first_name, last_name, gender""",
    "votes": "SELECT " + ", ".join(_COUNT.format(c) if c in COUNT_COLUMNS else c for c in VOTE_COLUMNS) + " FROM {db}.raw_votes",
    "ballots": """
        SELECT b.member_id, b.first_name, b.last_name, b.faction, nullif(b.choice, '') AS choice,
               b.parent_id, b.list_idx, b.row_id, v.vote_id
        FROM {db}.raw_ballots b JOIN {db}.raw_votes v ON b.parent_id = v.row_id WHERE NOT v.is_consensus""",
}


def show_table(spark: SparkSession, database: str, name: str, columns: list[str], paths: list[str]) -> None:
    """Point the view of a raw table to the folders that hold it now."""
    parts = [f"SELECT {', '.join(columns)} FROM parquet.`{path}`" for path in paths]
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{name} AS {' UNION ALL '.join(parts)}")


def show_models(spark: SparkSession, database: str) -> None:
    for name, query in MODELS.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{name} AS " + query.replace("{db}", f"`{database}`"))
