"""Which references could the membership database declare?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowage.operators import references
from stowage.plans.membership_schema import MEMBERSHIP_TABLES
from stowage.sources.tables import read_tables


def candidate_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the membership tables whose values nearly all stand in a key column.

    The site's database declares no foreign keys.  This list is what an archivist
    chooses from, so that the archived package can have some.
    """
    return references.candidate_references(read_tables(spark, source_dir, MEMBERSHIP_TABLES))


_COMPARED = {
    "wp_users": "id user_login user_email display_name user_status",
    "wp_usermeta": "umeta_id user_id meta_key meta_value",
    "wp_mepr_transactions": "id user_id status trans_num",
    "wp_posts": "id post_author post_parent post_type post_status post_title post_content",
    "interesse": "order_id billing_first_name billing_last_name billing_e_mail billing_phone customer_id",
    "aktive_medlemmer": "email medlemsnummer kategori",
    "partoutkort": "billettkjoeper_e_post billett_nr sesong",
}

# The list stated in plain SQL, used by the tests.
CANDIDATE_REFERENCES_SQL = "WITH cells AS (" + " UNION ALL ".join(
    f"SELECT '{table}' AS t, '{column}' AS c, CAST({column} AS VARCHAR) AS v FROM (SELECT DISTINCT * FROM {table})"
    for table, columns in _COMPARED.items() for column in columns.split()) + """),
held AS (SELECT DISTINCT t, c, v FROM cells WHERE v <> ''),
sizes AS (SELECT t, c, count(*) AS n FROM held GROUP BY t, c),
keys AS (SELECT t, c, count(*) AS n FROM cells GROUP BY t, c HAVING count(*) = count(DISTINCT nullif(v, '')))
SELECT s.t AS table_name, s.c AS column_name, k.t AS ref_table, k.c AS ref_column, s.n AS distinct_values,
       s.n - count(*) AS missing_values, k.n AS key_values
FROM held h JOIN held r ON h.v = r.v AND (h.t, h.c) <> (r.t, r.c)
JOIN keys k ON k.t = r.t AND k.c = r.c JOIN sizes s ON s.t = h.t AND s.c = h.c
GROUP BY s.t, s.c, s.n, k.t, k.c, k.n HAVING 10 * (s.n - count(*)) <= s.n
"""
