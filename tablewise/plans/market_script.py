"""The whole market script as one job.

Loads the seven tables with declared schemas, writes the twenty-rule violation
report (with quarantine and clean tables) and answers the script's ten
questions over the tables as loaded, writing each answer as its own table. The
merchant-year totals that two answers share are computed once and written, so
neither answer re-joins the order lines. Returns one row per question with the
number of rows it returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.numbers import as_double
from tablewise.plans import market as mk
from tablewise.plans.market_audit import load_validate
from tablewise.sources.schemas import MARKET_TABLES
from tablewise.sources.tables import read_tables
from tablewise.workspace import answer_counts, new_run_dir, write_answers


def run_market_script(spark: SparkSession, t: dict[str, DataFrame], out_dir: str,
                      include: str = "Super Drive", exclude: str = "Routers",
                      merchant=None, category: str = "Networking", factor=0.8,
                      customer=None) -> DataFrame:
    """Run the market script over tables ``t``, writing under ``out_dir``."""
    merchant = merchant if merchant is not None else mk.first_merchant_name(t["merchants"])
    customer = customer if customer is not None else mk.first_buyer_name(t["buyers"])
    spend = mk.merchant_customer_totals(t["merchants"], t["sell"], t["products"], t["contain"],
                                        t["shop_orders"], t["place"], t["buyers"])
    answers = {
        "market_out_of_stock": lambda: mk.out_of_stock(t["merchants"], t["sell"], t["products"]),
        "market_unlisted_products": lambda: mk.unlisted_products(t["products"], t["sell"]),
        "market_purchase_count_except": lambda: mk.purchase_count_except(
            t["products"], t["contain"], t["shop_orders"], t["place"], t["buyers"], include, exclude),
        "market_discounted_prices": lambda: mk.discounted_prices(
            t["products"], t["sell"], t["merchants"], merchant, category, factor),
        "market_customer_purchases": lambda: mk.customer_purchases(
            t["buyers"], t["place"], t["shop_orders"], t["contain"], t["products"], t["sell"], customer),
        "market_annual_value": lambda: mk.annual_value(_totals()).select(
            "merchant", "sales_year", as_double(F.col("mean")).alias("avg_value")),
        "market_top_annual_value": lambda: mk.top_annual_value(_totals()),
        "market_cheapest_shipping": lambda: mk.cheapest_shipping(t["shop_orders"]),
        "market_top_product_sellers": lambda: mk.top_product_sellers(
            t["products"], t["contain"], t["shop_orders"], t["sell"], t["merchants"]),
        "market_spend_extremes": lambda: mk.spend_extremes(spend, mk.few_merchants(t["merchants"])),
    }
    totals_path = f"{out_dir}/shared/merchant_year_totals"

    def _totals() -> DataFrame:
        return spark.read.parquet(totals_path)

    def year_answers() -> None:
        # The two answers built on merchant-year totals share one written table.
        mk.merchant_year_totals(t["merchants"], t["sell"], t["contain"], t["shop_orders"], t["place"]) \
            .write.parquet(totals_path)
        for name in shared:
            answers[name]().write.parquet(f"{out_dir}/answers/{name}")

    shared = ("market_annual_value", "market_top_annual_value")
    rest = {n: a for n, a in answers.items() if n not in shared}
    write_answers(rest, out_dir, before=[lambda: load_validate(spark, t, f"{out_dir}/validation"), year_answers])
    return answer_counts(spark, out_dir, answers)


def market_script_run(spark: SparkSession, root: str, out_dir: str | None = None,
                      include: str = "Super Drive", exclude: str = "Routers",
                      merchant=None, category: str = "Networking", factor=0.8,
                      customer=None) -> DataFrame:
    """The whole market script: rules report, ten answers written, row count per answer.

    The parameters are those of :func:`run_market_script`."""
    out_dir = out_dir or new_run_dir(spark, "market_script_run")
    return run_market_script(spark, read_tables(spark, root, MARKET_TABLES), out_dir,
                             include, exclude, merchant, category, factor, customer)
