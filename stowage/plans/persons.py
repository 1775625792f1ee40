"""One register of persons from accounts, shop requests, the member list and season-ticket buyers."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stowage.operators.graph import connected_components
from stowage.plans.outputs import replace_table
from stowage.sources.tables import read_tables
from stowage.workspace import checkpoint, job_dir

#: The e-mail column of each list, and the name of its count in the register.
LISTS = {
    "wp_users": ("user_email", "accounts"), "interesse": ("billing_e_mail", "requests"),
    "aktive_medlemmer": ("email", "memberships"), "partoutkort": ("billettkjoeper_e_post", "tickets"),
}
RUN = 100_000
COUNTS = tuple(count for _, count in LISTS.values())


def address(email: Column) -> Column:
    """The address without white space around it and with A to Z in lower case; NULL if nothing is left."""
    bare = F.trim(email, F.lit(" \t\r\n\u00a0"))
    return F.nullif(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def person_register(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Merge the four lists into one row per person, with how often each stands on every list.

    Records belong together if they share an address, if a request names an account, or if other records
    connect them in these ways.  Records are counted per address or account before they
    are merged, so an address with very many records is one row from then on.  A record without either is a person
    of its own.  The register is written as a table, which replaces an earlier one.
    """
    records = None
    for name, table in read_tables(spark, source_dir, LISTS).items():
        email, count = LISTS[name]
        account = {"wp_users": F.col("id").cast("string"), "interesse": F.col("customer_id")}.get(name, F.lit(None).cast("string"))
        rows = table.distinct().select(address(F.col(email)).alias("email"), account.alias("account"), F.lit(count).alias("list"))
        records = rows if records is None else records.unionByName(rows)
    # An account may be named by requests only if it exists.
    counted = checkpoint(records.groupBy("email", "account", "list").agg(F.count("*").alias("n")))
    accounts = counted.filter("list = 'accounts'").select("account").distinct().withColumn("known", F.lit(True))
    grouped = checkpoint(counted.join(accounts, "account", "left")
                         .withColumn("account", F.when(F.col("known") & ~((F.col("list") == "requests") & (F.col("account") == "0")), F.col("account")))
                         .groupBy("email", "account").agg(*(F.coalesce(F.sum(F.when(F.col("list") == c, F.col("n"))), F.lit(0)).alias(c) for c in COUNTS)))
    by_email, by_account = F.concat(F.lit("@"), "email"), F.concat(F.lit("#"), "account")
    linked = connected_components(grouped.filter("email is not null and account is not null").select(by_email.alias("a"), by_account.alias("b")))
    named = grouped.filter("email is not null or account is not null").withColumn("node", F.coalesce(by_email, by_account))
    persons = (named.join(linked, "node", "left").groupBy(F.coalesce("component", "node").alias("person"))
               .agg(F.min(F.col("account").cast("bigint")).alias("user_id"), F.min("email").alias("email"), *(F.sum(c).alias(c) for c in COUNTS))
               .drop("person"))
    # What has neither address nor account is only counted so far: each such record is one person.
    alone = grouped.filter("email is null and account is null").select(F.explode(F.array(*(
        F.struct(F.col(c).alias("n"), *(F.lit(int(c == d)).cast("bigint").alias(d) for d in COUNTS)) for c in COUNTS))).alias("r"))
    # They come back in runs of bounded length, spread over tasks.
    runs = alone.filter("r.n > 0").select("r.*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("r.n") - 1, F.lit(RUN))).alias("start")).repartition("start")
    alone = runs.select("*", F.explode(F.sequence(F.col("start"), F.least(F.col("start") + RUN, F.col("n")) - 1)).alias("i")).select(
        F.lit(None).cast("bigint").alias("user_id"), F.lit(None).cast("string").alias("email"), *COUNTS)
    return replace_table(persons.unionByName(alone), out or job_dir(spark, "person_register", source_dir) + "/persons")


# The same result in plain SQL, used by the tests.
_ADDRESS = "nullif(translate(trim({}, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')"
PERSON_REGISTER_SQL = f"""
WITH RECURSIVE records AS (
  SELECT row_number() OVER () AS r, * FROM (
    SELECT 'accounts' AS list, {_ADDRESS.format('user_email')} AS email, id AS account FROM (SELECT DISTINCT * FROM wp_users)
    UNION ALL
    SELECT 'requests', {_ADDRESS.format('billing_e_mail')}, u.id
    FROM (SELECT DISTINCT * FROM interesse) i LEFT JOIN (SELECT DISTINCT id FROM wp_users) u ON i.customer_id = u.id::VARCHAR AND i.customer_id <> '0'
    UNION ALL SELECT 'memberships', {_ADDRESS.format('email')}, NULL FROM (SELECT DISTINCT * FROM aktive_medlemmer)
    UNION ALL SELECT 'tickets', {_ADDRESS.format('billettkjoeper_e_post')}, NULL FROM (SELECT DISTINCT * FROM partoutkort))
),
nodes AS (SELECT r, '@' || email AS node FROM records WHERE email IS NOT NULL
          UNION ALL SELECT r, '#' || account FROM records WHERE account IS NOT NULL),
pairs AS (SELECT DISTINCT a.node AS a, b.node AS b FROM nodes a JOIN nodes b ON a.r = b.r),
reach(a, b) AS (SELECT a, b FROM pairs UNION SELECT reach.a, pairs.b FROM reach JOIN pairs ON reach.b = pairs.a),
named AS (SELECT a AS node, min(b) AS person FROM reach GROUP BY a),
placed AS (SELECT r, min(person) AS person FROM nodes JOIN named USING (node) GROUP BY r)
SELECT min(account) AS user_id, min(email) AS email, count(*) FILTER (list = 'accounts') AS accounts,
       count(*) FILTER (list = 'requests') AS requests, count(*) FILTER (list = 'memberships') AS memberships,
       count(*) FILTER (list = 'tickets') AS tickets
FROM records LEFT JOIN placed USING (r) GROUP BY coalesce(person, 'record ' || r)
"""
