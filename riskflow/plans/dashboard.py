"""Dashboard queries: a full refresh from chunk files, or individual panels from the account table."""

from pyspark.sql import DataFrame, SparkSession

from riskflow.jobs.dashboard import refresh_dashboard
from riskflow.operators import charts
from riskflow.operators.cleaning import drop_incomplete
from riskflow.operators.sketches import uniform_sample
from riskflow.plans import shared_sql as sql
from riskflow.plans.inputs import feed_files
from riskflow.schema import STATUS_COLUMNS
from riskflow.sources.tables import read_table
from riskflow.storage.scratch import create_scratch_folder

_CARD_METRICS_SQL = """SELECT count(*) AS total_customers, avg(limit_bal) AS avg_credit_limit,
    100 * avg(default_payment_next_month) AS default_rate FROM accounts"""
_HISTOGRAM_BINS_SQL = """SELECT CAST(if(hi = lo, 0, least(49, 50 * (x - lo) // (hi - lo))) AS INTEGER) AS bin_no, count(*) AS n
    FROM (SELECT x, min(x) OVER () AS lo, max(x) OVER () AS hi
          FROM (SELECT CAST(limit_bal AS BIGINT) AS x FROM accounts WHERE limit_bal IS NOT NULL))
    GROUP BY ALL"""
_SCATTER_POINTS_SQL = """SELECT age, limit_bal, default_payment_next_month, count(*) AS point_count FROM accounts
    WHERE age IS NOT NULL AND limit_bal IS NOT NULL AND default_payment_next_month IS NOT NULL GROUP BY ALL"""
_DEFAULT_SHARE_SQL = """SELECT education, avg(default_payment_next_month) AS default_share FROM accounts
    WHERE education IS NOT NULL GROUP BY ALL ORDER BY education"""
_STATUS_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS status_column, {month} AS month_no, avg({name}) AS avg_status FROM accounts"
    for month, name in enumerate(STATUS_COLUMNS, start=1)
)
_WITH_ACCOUNTS_SQL = "WITH accounts AS (SELECT * FROM card_accounts)"


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary cards and all four charts from the feed's chunk files."""
    with feed_files(spark, data_dir) as feed_dir:
        return refresh_dashboard(
            spark, feed_dir, create_scratch_folder(spark, "panels").path
        )


DASHBOARD_REFRESH_SQL = f"""
WITH accounts AS ({sql.CHUNK_REPORTS}), cards AS ({_CARD_METRICS_SQL})
SELECT 'cards' AS panel, 'total_customers' AS item, CAST(total_customers AS DOUBLE) AS figure FROM cards
UNION ALL SELECT 'cards', 'avg_credit_limit', avg_credit_limit FROM cards
UNION ALL SELECT 'cards', 'default_rate', default_rate FROM cards
UNION ALL SELECT 'credit_dist', CAST(bin_no AS VARCHAR), n FROM ({_HISTOGRAM_BINS_SQL})
UNION ALL SELECT 'age_credit', concat_ws('/', age, limit_bal, default_payment_next_month), point_count FROM ({_SCATTER_POINTS_SQL})
UNION ALL SELECT 'edu_default', CAST(education AS VARCHAR), default_share FROM ({_DEFAULT_SHARE_SQL})
UNION ALL SELECT 'pay_status', status_column, avg_status FROM ({_STATUS_PROFILE_SQL})
"""


def summary_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three summary metrics: customer count, mean credit limit and default rate."""
    return charts.summary_cards(read_table(spark, data_dir, "card_accounts"))


SUMMARY_CARDS_SQL = f"{_WITH_ACCOUNTS_SQL} {_CARD_METRICS_SQL}"


def limit_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a credit-limit histogram with 50 equal-width bins between the minimum and maximum."""
    return charts.histogram(read_table(spark, data_dir, "card_accounts"))


LIMIT_HISTOGRAM_SQL = f"""
{_WITH_ACCOUNTS_SQL},
span AS (SELECT CAST(min(limit_bal) AS BIGINT) AS lo, CAST(max(limit_bal) AS BIGINT) AS hi FROM accounts),
every_bin AS (SELECT lo, hi, unnest(range(if(lo = hi, 1, 50))) AS bin_no FROM span WHERE lo IS NOT NULL)
SELECT CAST(bin_no AS INTEGER) AS bin_no, lo + bin_no * (hi - lo) / 50 AS bin_low,
       lo + (bin_no + 1) * (hi - lo) / 50 AS bin_high, coalesce(n, 0) AS account_count
FROM every_bin LEFT JOIN ({_HISTOGRAM_BINS_SQL}) USING (bin_no)
"""


def age_limit_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts per age, credit limit and outcome for the scatter plot."""
    return charts.count_scatter_points(read_table(spark, data_dir, "card_accounts"))


AGE_LIMIT_POINTS_SQL = f"{_WITH_ACCOUNTS_SQL} {_SCATTER_POINTS_SQL}"


def age_limit_sample(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """Take a deterministic uniform sample of the feed for the scatter plot, when there are too many points to draw."""
    key = ("file_path", "line_no")
    reports = read_table(spark, data_dir, "card_feed").select(
        *key, *charts.SCATTER_COLUMNS
    )
    return uniform_sample(drop_incomplete(reports, charts.SCATTER_COLUMNS), key, size)


def education_default_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of defaults per non-null education level for the bar chart, in ascending level order."""
    shares = charts.default_share_by(
        read_table(spark, data_dir, "card_accounts"), "education"
    )
    return shares.drop("labelled_records").orderBy("education")


EDUCATION_DEFAULT_SHARE_SQL = f"{_WITH_ACCOUNTS_SQL} {_DEFAULT_SHARE_SQL}"


def payment_status_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean payment status in each of the six months for the line chart."""
    return charts.average_status_by_month(
        read_table(spark, data_dir, "card_accounts")
    ).drop("value_count")


PAYMENT_STATUS_PROFILE_SQL = f"{_WITH_ACCOUNTS_SQL} {_STATUS_PROFILE_SQL}"
