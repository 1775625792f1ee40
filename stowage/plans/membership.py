"""The membership analysis over the staged membership site.

Inputs: accounts (``wp_users``), their key-value attributes (``wp_usermeta``),
payments (``wp_mepr_transactions``), shop requests (``interesse``), the active
member list (``aktive_medlemmer``) and season-ticket buyers (``partoutkort``).

Outputs: the users table, yearly activity, paid years and streaks, duplicate
groups, the tenure report, the requests table with tiers and duplicate counts,
and the ranking of eligible members.  Matching of e-mail addresses and names
is exact throughout: case and white space matter and NULL matches nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stowage.operators import membership as M
from stowage.operators.rows import with_row_id
from stowage.operators.skew import lookup_join
from stowage.plans.membership_schema import ANALYSIS_TABLES
from stowage.plans.outputs import replace_table, run_folder
from stowage.sinks.xlsx import write_xlsx
from stowage.sources.tables import read_table, read_tables, require_tables
from stowage.workspace import checkpoint, job_dir

ANCHOR_YEAR = 2022
STREAK_SPAN = 21
NAME_ATTRIBUTES = ("first_name", "last_name")
CONTACT_ATTRIBUTES = ("first_name", "last_name", "billing_phone", "billing_city", "newsletter")
DUPLICATE_FIELDS = ("user_email", "display_name", "first_last_name")
TENURE_COLUMNS = (
    "user_id", "user_email", "first_name", "last_name", "display_name", "years", "consecutive_years",
    "user_email_dupes", "display_name_dupes", "first_last_name_dupes",
)
DUPLICATE_COLUMNS = tuple(f + "_dupes" for f in DUPLICATE_FIELDS)
#: Rows of a duplicate group repeat its whole list; Parquet stores a list once while its dictionary has room.
REPEATED_TEXT = {"parquet.dictionary.page.size": str(128 * 1024 * 1024)}


def _completed(status: str = "complete"):
    return F.col("status") == status


# ---------------------------------------------------------------- users side

def member_users_frame(users: DataFrame, meta: DataFrame) -> DataFrame:
    """Every account with its first and last name attributes; repeats multiply rows."""
    ent = users.select(F.col("id").alias("user_id"), "user_email", "display_name")
    return M.attach_attributes(ent, meta, NAME_ATTRIBUTES, key="user_id")


def attributes_frame(users: DataFrame, meta: DataFrame, names=CONTACT_ATTRIBUTES) -> DataFrame:
    ent = users.select(F.col("id").alias("user_id"), "user_email")
    return M.attach_attributes(ent, meta, names, key="user_id")


def people_frame(users: DataFrame, meta: DataFrame) -> DataFrame:
    """One row per account, with one chosen first and last name (the earliest stored)."""
    names = M.pick_attributes(meta, NAME_ATTRIBUTES)
    return users.select(F.col("id").alias("user_id"), "user_email", "display_name").join(names, "user_id", "left")


def paid_years(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct ``(user_id, year)`` of completed, dated payments of existing accounts."""
    years = M.activity_years(payments, "user_id", "created_at", _completed())
    return years.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")


def activity_frame(users: DataFrame, meta: DataFrame, payments: DataFrame) -> DataFrame:
    years = M.activity_years(payments, "user_id", "created_at", _completed())
    return years.join(people_frame(users, meta), "user_id").select(
        "user_id", "year", "user_email", "first_name", "last_name", "display_name")


def numbered_tenure(users: DataFrame, meta: DataFrame, payments: DataFrame,
                    anchor: int = ANCHOR_YEAR, span: int = STREAK_SPAN) -> tuple[DataFrame, DataFrame]:
    """Per active user: contact fields, paid years, streak and the numbers of their duplicate groups; and those groups."""
    summary = M.year_summary(paid_years(users, payments), "user_id", "year", anchor, span)
    people = people_frame(users, meta).join(summary, "user_id")
    people = people.withColumn("first_last_name", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")))
    # The population feeds the report and every duplicate field; materialize it once.
    people = checkpoint(people)
    numbered, groups = M.number_duplicate_groups(people, "user_id", DUPLICATE_FIELDS)
    return numbered.select(*TENURE_COLUMNS), groups


def tenure_frame(users: DataFrame, meta: DataFrame, payments: DataFrame,
                 anchor: int = ANCHOR_YEAR, span: int = STREAK_SPAN) -> DataFrame:
    """Per active user: contact fields, paid years, streak and duplicate groups."""
    return M.attach_group_ids(*numbered_tenure(users, meta, payments, anchor, span), DUPLICATE_COLUMNS)


def _write_tenure(numbered: DataFrame, groups: DataFrame, base: str) -> DataFrame:
    """The report as a table and as a workbook ranked by streak; returns the table."""
    numbered = checkpoint(numbered)
    table = replace_table(M.attach_group_ids(numbered, groups, DUPLICATE_COLUMNS), base + "/table", REPEATED_TEXT)
    write_xlsx(numbered, run_folder(base + "/workbook"), order_by=[F.desc("consecutive_years"), F.col("user_id")],
               texts=groups.select("group", "ids"), text_columns=DUPLICATE_COLUMNS, no_text="0").collect()
    return table


# ------------------------------------------------------------- requests side

def request_rows_frame(requests: DataFrame) -> DataFrame:
    """Requests projected to contact fields and numbered 1.. in ascending order_id."""
    numbered = with_row_id(requests, ["order_id"], name="id")
    return numbered.select(
        "id", F.col("billing_first_name").alias("first_name"), F.col("billing_last_name").alias("last_name"),
        F.col("billing_e_mail").alias("email"), F.col("billing_phone").alias("phone"),
        F.col("customer_id").alias("user_id"))


def request_report_frame(requests: DataFrame, members: DataFrame, tickets: DataFrame) -> DataFrame:
    """Requests with tier and duplicate count.

    Everything per e-mail is worked out once per distinct address (its number
    of requests, and its tier from the two lists), then attached to the
    request rows by a join that keeps a heavily repeated address balanced.
    """
    rows = request_rows_frame(requests)
    per_email = rows.filter(F.col("email").isNotNull()).groupBy("email").agg(F.count(F.lit(1)).alias("_n"))
    per_email = M.membership_tier(per_email, "email", members.select("email"),
                                  tickets.select("billettkjoeper_e_post"))
    per_email = per_email.withColumn("duplicates", F.when(F.col("_n") >= 2, F.col("_n")).otherwise(0).cast("int"))
    joined = lookup_join(rows, per_email, ["email"], "_n")
    return joined.select(
        "id", "first_name", "last_name", "email", "phone", "user_id",
        F.coalesce("active_member", F.lit(0)).cast("int").alias("active_member"),
        F.coalesce("duplicates", F.lit(0)).cast("int").alias("duplicates"))


# -------------------------------------------------------------------- jobs

def member_users(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """The users table of the analysis, written (replacing earlier contents) and read back."""
    t = read_tables(spark, source_dir, ["wp_users", "wp_usermeta"])
    df = member_users_frame(t["wp_users"], t["wp_usermeta"])
    return replace_table(df, out or job_dir(spark, "member_users", source_dir) + "/table")


def attach_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts widened with their contact attributes, one column per attribute."""
    t = read_tables(spark, source_dir, ["wp_users", "wp_usermeta"])
    return attributes_frame(t["wp_users"], t["wp_usermeta"])


def activity_years(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """One row per user and calendar year with a completed payment, written as a table."""
    t = read_tables(spark, source_dir, ["wp_users", "wp_usermeta", "wp_mepr_transactions"])
    df = activity_frame(t["wp_users"], t["wp_usermeta"], t["wp_mepr_transactions"])
    return replace_table(df, out or job_dir(spark, "activity_years", source_dir) + "/table")


def collect_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """The years each active user paid, ascending and comma-joined."""
    t = read_tables(spark, source_dir, ["wp_users", "wp_mepr_transactions"])
    s = M.year_summary(paid_years(t["wp_users"], t["wp_mepr_transactions"]))
    return s.select("user_id", "years")


def consecutive_years(spark: SparkSession, source_dir: str, anchor: int = ANCHOR_YEAR,
                      span: int = STREAK_SPAN) -> DataFrame:
    """Each active user's unbroken run of paid years ending in ``anchor``."""
    t = read_tables(spark, source_dir, ["wp_users", "wp_mepr_transactions"])
    s = M.year_summary(paid_years(t["wp_users"], t["wp_mepr_transactions"]), anchor=anchor, span=span)
    return s.select("user_id", "consecutive_years")


def duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each active user, the ids of active users sharing e-mail, display name or full name."""
    t = read_tables(spark, source_dir, ["wp_users", "wp_usermeta", "wp_mepr_transactions"])
    df = tenure_frame(t["wp_users"], t["wp_usermeta"], t["wp_mepr_transactions"])
    return df.select("user_id", "user_email_dupes", "display_name_dupes", "first_last_name_dupes")


def membership_tenure_report(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """The tenure report: checks all six inputs, writes the table and a workbook
    sorted by streak, and returns the table."""
    require_tables(spark, source_dir, ANALYSIS_TABLES)
    t = read_tables(spark, source_dir, ["wp_users", "wp_usermeta", "wp_mepr_transactions"])
    base = out or job_dir(spark, "membership_tenure_report", source_dir)
    return _write_tenure(*numbered_tenure(t["wp_users"], t["wp_usermeta"], t["wp_mepr_transactions"]), base)


def request_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shop requests projected to contact fields and numbered from 1."""
    return request_rows_frame(read_table(spark, source_dir, "interesse"))


def request_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each request, how many requests share exactly its e-mail address."""
    rows = request_rows_frame(read_table(spark, source_dir, "interesse"))
    per_email = rows.filter(F.col("email").isNotNull()).groupBy("email").agg(F.count(F.lit(1)).alias("_n"))
    joined = lookup_join(rows, per_email, ["email"], "_n")
    return joined.select("id", "email", F.when(F.col("_n") >= 2, F.col("_n")).otherwise(0).cast("int")
                         .alias("duplicates"))


def membership_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each request marked 0, 1 (on the member list) or 2 (also a season-ticket buyer)."""
    t = read_tables(spark, source_dir, ["interesse", "aktive_medlemmer", "partoutkort"])
    return request_report_frame(t["interesse"], t["aktive_medlemmer"], t["partoutkort"]).select(
        "id", "email", "active_member")


def request_report(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """The requests table with tier and duplicate count, written as a table and a workbook."""
    t = read_tables(spark, source_dir, ["interesse", "aktive_medlemmer", "partoutkort"])
    base = out or job_dir(spark, "request_report", source_dir)
    table = replace_table(request_report_frame(t["interesse"], t["aktive_medlemmer"], t["partoutkort"]),
                          base + "/table")
    write_xlsx(table.select("first_name", "last_name", "email", "phone", "user_id", "active_member", "duplicates",
                            "id"),
               run_folder(base + "/workbook"), order_by=["id"], exclude=("id",)).collect()
    return table


def eligible_members_report(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Active users whose e-mail made a request while on the member list but not
    the ticket list, exported as a workbook ranked by streak."""
    require_tables(spark, source_dir, ANALYSIS_TABLES)
    t = read_tables(spark, source_dir, ANALYSIS_TABLES)
    tenure, groups = numbered_tenure(t["wp_users"], t["wp_usermeta"], t["wp_mepr_transactions"])
    report = request_report_frame(t["interesse"], t["aktive_medlemmer"], t["partoutkort"])
    asked = report.filter(F.col("active_member") == 1).select(F.col("email").alias("_email"))
    eligible = tenure.join(asked, tenure["user_email"] == asked["_email"], "left_semi")
    base = out or job_dir(spark, "eligible_members_report", source_dir)
    return _write_tenure(eligible, groups, base)


# ------------------------------------------------------ results stated in SQL
# The same results stated in plain SQL over the staged tables (one view per
# table), used by the tests to check the jobs above.  Where the analysis
# leaves a choice open (which of several stored names a user shows), the SQL
# makes the same choice as the jobs: the earliest stored attribute.

_PAID_YEARS_SQL = """
years AS (
  SELECT DISTINCT t.user_id, CAST(year(t.created_at) AS INTEGER) AS year
  FROM wp_mepr_transactions t
  WHERE t.status = 'complete' AND t.created_at IS NOT NULL
    AND EXISTS (SELECT 1 FROM wp_users u WHERE u.id = t.user_id)
)"""

_CHOSEN_NAMES_SQL = """
ranked_names AS (
  SELECT user_id, meta_key, meta_value,
         row_number() OVER (PARTITION BY user_id, meta_key ORDER BY umeta_id) AS rn
  FROM wp_usermeta WHERE meta_key IN ('first_name', 'last_name')
),
names AS (
  SELECT user_id,
         max(meta_value) FILTER (WHERE meta_key = 'first_name') AS first_name,
         max(meta_value) FILTER (WHERE meta_key = 'last_name') AS last_name
  FROM ranked_names WHERE rn = 1 GROUP BY user_id
)"""

_TENURE_SQL = f"""
WITH {_PAID_YEARS_SQL},
{_CHOSEN_NAMES_SQL},
pop AS (
  SELECT u.id AS user_id, u.user_email, n.first_name, n.last_name, u.display_name,
         n.first_name || ' ' || n.last_name AS first_last_name
  FROM wp_users u LEFT JOIN names n ON n.user_id = u.id
  WHERE u.id IN (SELECT user_id FROM years)
),
joined AS (
  SELECT user_id, string_agg(lpad(CAST(year AS VARCHAR), 4, '0'), ',' ORDER BY year) AS years
  FROM years GROUP BY user_id
),
gaps AS (
  SELECT p.user_id, min(k.k) AS first_gap
  FROM pop p CROSS JOIN range(0, 21) AS k(k)
  WHERE NOT EXISTS (SELECT 1 FROM years y WHERE y.user_id = p.user_id AND y.year = 2022 - k.k)
  GROUP BY p.user_id
),
e AS (SELECT user_email AS v, string_agg(CAST(user_id AS VARCHAR), ',' ORDER BY user_id) AS ids
      FROM pop WHERE user_email IS NOT NULL GROUP BY user_email HAVING count(*) >= 2),
d AS (SELECT display_name AS v, string_agg(CAST(user_id AS VARCHAR), ',' ORDER BY user_id) AS ids
      FROM pop WHERE display_name IS NOT NULL GROUP BY display_name HAVING count(*) >= 2),
f AS (SELECT first_last_name AS v, string_agg(CAST(user_id AS VARCHAR), ',' ORDER BY user_id) AS ids
      FROM pop WHERE first_last_name IS NOT NULL GROUP BY first_last_name HAVING count(*) >= 2),
tenure AS (
  SELECT p.user_id, p.user_email, p.first_name, p.last_name, p.display_name, j.years,
         CAST(coalesce(g.first_gap, 21) AS INTEGER) AS consecutive_years,
         coalesce(e.ids, '0') AS user_email_dupes, coalesce(d.ids, '0') AS display_name_dupes,
         coalesce(f.ids, '0') AS first_last_name_dupes
  FROM pop p JOIN joined j ON j.user_id = p.user_id
  LEFT JOIN gaps g ON g.user_id = p.user_id
  LEFT JOIN e ON e.v = p.user_email LEFT JOIN d ON d.v = p.display_name LEFT JOIN f ON f.v = p.first_last_name
)"""

MEMBER_USERS_SQL = """
SELECT u.id AS user_id, u.user_email, u.display_name, f.meta_value AS first_name, l.meta_value AS last_name
FROM wp_users u
LEFT JOIN wp_usermeta f ON f.user_id = u.id AND f.meta_key = 'first_name'
LEFT JOIN wp_usermeta l ON l.user_id = u.id AND l.meta_key = 'last_name'
"""

ATTACH_ATTRIBUTES_SQL = """
SELECT u.id AS user_id, u.user_email, a.meta_value AS first_name, b.meta_value AS last_name,
       c.meta_value AS billing_phone, d.meta_value AS billing_city, e.meta_value AS newsletter
FROM wp_users u
LEFT JOIN wp_usermeta a ON a.user_id = u.id AND a.meta_key = 'first_name'
LEFT JOIN wp_usermeta b ON b.user_id = u.id AND b.meta_key = 'last_name'
LEFT JOIN wp_usermeta c ON c.user_id = u.id AND c.meta_key = 'billing_phone'
LEFT JOIN wp_usermeta d ON d.user_id = u.id AND d.meta_key = 'billing_city'
LEFT JOIN wp_usermeta e ON e.user_id = u.id AND e.meta_key = 'newsletter'
"""

ACTIVITY_YEARS_SQL = f"""
WITH {_PAID_YEARS_SQL},
{_CHOSEN_NAMES_SQL}
SELECT y.user_id, y.year, u.user_email, n.first_name, n.last_name, u.display_name
FROM years y JOIN wp_users u ON u.id = y.user_id LEFT JOIN names n ON n.user_id = y.user_id
"""

COLLECT_YEARS_SQL = f"""
WITH {_PAID_YEARS_SQL}
SELECT user_id, string_agg(lpad(CAST(year AS VARCHAR), 4, '0'), ',' ORDER BY year) AS years
FROM years GROUP BY user_id
"""

CONSECUTIVE_YEARS_SQL = _TENURE_SQL + "\nSELECT user_id, consecutive_years FROM tenure\n"

DUPLICATE_GROUPS_SQL = _TENURE_SQL + """
SELECT user_id, user_email_dupes, display_name_dupes, first_last_name_dupes FROM tenure
"""

MEMBERSHIP_TENURE_REPORT_SQL = _TENURE_SQL + "\nSELECT * FROM tenure\n"

_REQUESTS_SQL = """
requests AS (
  SELECT CAST(row_number() OVER (ORDER BY order_id) AS BIGINT) AS id,
         billing_first_name AS first_name, billing_last_name AS last_name, billing_e_mail AS email,
         billing_phone AS phone, customer_id AS user_id
  FROM interesse
),
counts AS (
  SELECT billing_e_mail AS v, count(*) AS n FROM interesse
  WHERE billing_e_mail IS NOT NULL GROUP BY billing_e_mail HAVING count(*) >= 2
),
report AS (
  SELECT r.*,
         CAST(CASE WHEN r.email IN (SELECT email FROM aktive_medlemmer WHERE email IS NOT NULL)
                   THEN CASE WHEN r.email IN (SELECT billettkjoeper_e_post FROM partoutkort
                                              WHERE billettkjoeper_e_post IS NOT NULL) THEN 2 ELSE 1 END
                   ELSE 0 END AS INTEGER) AS active_member,
         CAST(coalesce(c.n, 0) AS INTEGER) AS duplicates
  FROM requests r LEFT JOIN counts c ON c.v = r.email
)"""

REQUEST_ROWS_SQL = f"WITH {_REQUESTS_SQL}\nSELECT id, first_name, last_name, email, phone, user_id FROM requests\n"

REQUEST_DUPLICATES_SQL = f"WITH {_REQUESTS_SQL}\nSELECT id, email, duplicates FROM report\n"

MEMBERSHIP_TIER_SQL = f"WITH {_REQUESTS_SQL}\nSELECT id, email, active_member FROM report\n"

REQUEST_REPORT_SQL = f"""WITH {_REQUESTS_SQL}
SELECT id, first_name, last_name, email, phone, user_id, active_member, duplicates FROM report
"""

ELIGIBLE_MEMBERS_REPORT_SQL = _TENURE_SQL + f""",
{_REQUESTS_SQL}
SELECT * FROM tenure WHERE user_email IN (SELECT email FROM report WHERE active_member = 1)
"""
