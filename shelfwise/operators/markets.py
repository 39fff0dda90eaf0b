"""Market, client and tag analytics over the weekly fact table.

Facts are addressed by (asin, tld, week_beginning).  Tag queries pick the
products carrying any or all requested tags in a market and return their
facts in a trailing window of weeks.  Requested values are validated first;
validation runs against the tag table without collecting it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import trailing_window

# The nine markets (top-level-domain codes) the warehouse serves.
MARKETS = ("com", "couk", "cojp", "ca", "es", "it", "fr", "de", "mx")
# Client ids the market queries always leave out.
BLOCKED_CLIENT_IDS = (527, 553, 555)
# Client type left out of the eligible-client list.
EXCLUDED_CLIENT_TYPE = 10
# A requested date must read as year-month-day with 1-2 digit month and day.
DATE_SHAPE = r"^\d{4}-\d{1,2}-\d{1,2}$"

class InvalidRequestError(ValueError):
    """Raised when requested tags, markets or dates fail validation."""


def _external() -> Column:
    return ((F.col("client_active") == 1) & (F.col("internal_client") != 1)
            & F.col("deleted_at").isNull())


def _active_external(accounts: DataFrame, tld: str) -> Column:
    return (F.col("tld") == F.lit(tld)) & _external()


def eligible_clients(accounts: DataFrame, tld: str,
                     blocked: Iterable[int] = BLOCKED_CLIENT_IDS,
                     excluded_type: int = EXCLUDED_CLIENT_TYPE) -> DataFrame:
    """Active, external, undeleted accounts of a market, less the block-list
    and the excluded type.  NULL flags drop the row (unknown is not true)."""
    cond = (_active_external(accounts, tld)
            & ~F.col("id").isin(*blocked)
            & (F.col("client_type_id") != excluded_type))
    return accounts.where(cond).select("id")


def market_catalog(accounts: DataFrame, catalog: DataFrame, tld: str) -> DataFrame:
    """(asin, client_id) for every listing of a market's active, undeleted,
    external clients; no block-list, no type test, no deduplication."""
    clients = accounts.where(_active_external(accounts, tld)).select(
        F.col("id").alias("client_id"))
    return catalog.join(clients, "client_id", "left_semi").select("asin", "client_id")


def client_field(accounts: DataFrame, catalog: DataFrame, field: str) -> DataFrame:
    """One account attribute, as text, for every distinct client of the catalog."""
    if field not in accounts.columns or field == "id":
        raise ValueError(f"unknown account field {field!r}")
    values = accounts.select(F.col("id").alias("client_id"),
                             F.col(field).cast("string").alias("value"))
    return (catalog.select("client_id").distinct()
            .join(values, "client_id", "left").select("client_id", "value"))


def weekly_slice(facts: DataFrame, tld: str, asins: DataFrame, wb: str,
                 wb_end: str) -> DataFrame:
    """Every fact row of a market, a product list (a one-column DataFrame,
    semi-joined, never collected) and an inclusive week range."""
    rows = facts.where((F.col("tld") == F.lit(tld))
                       & F.col("week_beginning").between(F.to_date(F.lit(wb)),
                                                         F.to_date(F.lit(wb_end))))
    products = asins.select(F.col(asins.columns[0]).alias("asin"))
    return rows.join(products, "asin", "left_semi").select(*facts.columns)


def trailing_weeks(facts: DataFrame, wb: str, weeks: int) -> DataFrame:
    """Fact rows whose week lies in the ``weeks`` weeks ending at ``wb``."""
    return facts.where(trailing_window(F.col("week_beginning"), wb, weeks))


def _values_frame(spark: SparkSession, kind: str, values: Sequence[str]) -> DataFrame:
    rows = [(kind, v) for v in dict.fromkeys(values)]
    return spark.createDataFrame(rows, "kind string, value string")


def validate_values(tags_table: DataFrame, tags: Sequence[str] = (),
                    tlds: Sequence[str] = (), dates: Sequence[str] = ()) -> DataFrame:
    """Violations table (kind, value) for requested tags absent from the tag
    table (any market), markets outside the nine, and dates that are not real
    year-month-day dates.  No violations gives no rows.

    The tag check semi-joins the tag table to the (small) request first, so it
    reads the tag column once and never collects it."""
    spark = tags_table.sparkSession
    asked_tags = _values_frame(spark, "tag", tags)
    found = (tags_table.join(F.broadcast(asked_tags), F.col("tag") == F.col("value"),
                             "left_semi")
             .select(F.col("tag").alias("value")).distinct())
    bad_tags = asked_tags.join(found, "value", "left_anti").select("kind", "value")
    bad_tlds = _values_frame(spark, "tld", tlds).where(~F.col("value").isin(*MARKETS))
    asked_dates = _values_frame(spark, "date", dates)
    bad_dates = asked_dates.where(
        ~F.col("value").rlike(DATE_SHAPE)
        | F.try_to_date(F.col("value"), "yyyy-M-d").isNull())
    return bad_tags.unionByName(bad_tlds).unionByName(bad_dates)


def check_request(tags_table: DataFrame, tags: Sequence[str], tld: str, wb: str) -> None:
    """Fail when any requested tag, the market or the week start is invalid."""
    violations = validate_values(tags_table, tags, [tld], [wb]).collect()
    if violations:
        listed = ", ".join(f"{r.kind} {r.value!r}" for r in violations)
        raise InvalidRequestError(f"invalid request values: {listed}")


def _market_window(facts: DataFrame, tld: str, wb: str, weeks: int) -> DataFrame:
    return facts.where((F.col("tld") == F.lit(tld))
                       & trailing_window(F.col("week_beginning"), wb, weeks))


def _tagged(tags_table: DataFrame, tags: Sequence[str], tld: str) -> DataFrame:
    return tags_table.where((F.col("tld") == F.lit(tld))
                            & F.col("tag").isin(*dict.fromkeys(tags)))


def any_tag(facts: DataFrame, tags_table: DataFrame, tags: Sequence[str], tld: str,
            wb: str, weeks: int = 1, validate: bool = True) -> DataFrame:
    """Facts in the market and window for products with at least one tag."""
    if validate:
        check_request(tags_table, tags, tld, wb)
    products = _tagged(tags_table, tags, tld).select("asin")
    return (_market_window(facts, tld, wb, weeks)
            .join(products, "asin", "left_semi").select(*facts.columns))


def all_tags(facts: DataFrame, tags_table: DataFrame, tags: Sequence[str], tld: str,
             wb: str, weeks: int = 1, validate: bool = True) -> DataFrame:
    """Facts for products carrying every requested tag (relational division:
    distinct matching tags per product equal the distinct requested tags)."""
    if validate:
        check_request(tags_table, tags, tld, wb)
    wanted = len(set(tags))
    products = (_tagged(tags_table, tags, tld).groupBy("asin")
                .agg(F.countDistinct("tag").alias("n"))
                .where(F.col("n") == wanted).select("asin"))
    return (_market_window(facts, tld, wb, weeks)
            .join(products, "asin", "left_semi").select(*facts.columns))


def _sum_money(c: str) -> Column:
    return F.sum(c).cast("decimal(18,2)").alias(c)


def tag_comparison(facts: DataFrame, tags_table: DataFrame, tags: Sequence[str], tld: str,
                   wb: str, weeks: int = 1, validate: bool = True) -> DataFrame:
    """Weekly sales per combination of requested tags a product carries.

    Each product gets one label (its distinct matching tags, sorted, joined
    by '|'), so every fact row counts under exactly one label."""
    if validate:
        check_request(tags_table, tags, tld, wb)
    labels = (_tagged(tags_table, tags, tld).groupBy("asin")
              .agg(F.array_join(F.array_sort(F.collect_set("tag")), "|").alias("tag_label")))
    rows = _market_window(facts, tld, wb, weeks).join(labels, "asin", "inner")
    return (rows.groupBy("tag_label", "week_beginning")
            .agg(_sum_money("sales_1p"), _sum_money("sales_3p"),
                 F.count(F.lit(1)).alias("row_count")))


def tag_market_matrix(facts: DataFrame, tags_table: DataFrame) -> DataFrame:
    """Weekly sales per (market, tag, week) over all tags at once; a fact row
    counts under every tag its product carries in that market."""
    tags = (tags_table.where(F.col("tag").isNotNull())
            .select("asin", "tld", "tag").distinct())
    rows = facts.select("asin", "tld", "week_beginning", "sales_1p", "sales_3p").join(
        tags, ["asin", "tld"], "inner")
    return (rows.groupBy("tld", "tag", "week_beginning")
            .agg(F.countDistinct("asin").alias("products"),
                 _sum_money("sales_1p"), _sum_money("sales_3p"),
                 F.count(F.lit(1)).alias("rows")))


def latest_weekly_facts(facts: DataFrame) -> DataFrame:
    """One current row per (asin, lower-cased tld, week): the greatest
    loaded_at, then the greatest sales_1p, then sales_3p (NULL lowest).

    A max over a struct is a partial (map-side) aggregate, so a key with many
    restatements never lands whole in one task."""
    latest = F.max(F.struct("loaded_at", "sales_1p", "sales_3p", "units_1p", "units_3p",
                            "glance_views")).alias("m")
    return (facts.withColumn("tld", F.lower("tld"))
            .groupBy("asin", "tld", "week_beginning").agg(latest)
            .select("asin", "tld", "week_beginning", "m.sales_1p", "m.sales_3p",
                    "m.units_1p", "m.units_3p", "m.glance_views", "m.loaded_at"))


def weekly_market_totals(latest: DataFrame) -> DataFrame:
    """Per (market, week) over current facts.  The input has one row per
    (asin, tld, week), so counting rows counts distinct products."""
    return (latest.groupBy("tld", "week_beginning")
            .agg(F.count(F.lit(1)).alias("products"),
                 _sum_money("sales_1p"), _sum_money("sales_3p"),
                 F.sum("units_1p").cast("long").alias("units_1p"),
                 F.sum("units_3p").cast("long").alias("units_3p"),
                 F.sum("glance_views").cast("long").alias("glance_views")))


def facts_as_known(facts: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Weekly market totals as they were known at the start of each of ``dates``.

    A statement of a week holds from its load until the next one, so it counts on a
    run of the dates.  It is added where that run starts and taken off where it ends;
    adding up these changes per market and week gives the totals of every date.  The
    work thus depends on the number of statements, not on how many dates see them.
    Repeated dates count once."""
    days = sorted(set(dates))
    if not days:
        raise ValueError("at least one date is needed")
    asked = F.array(*(F.to_date(F.lit(d)) for d in days))

    def dates_up_to(moment: Column) -> Column:
        return F.size(F.filter(asked, lambda d: d.cast("timestamp_ntz") <= moment))

    key = ["asin", "tld", "week_beginning"]
    figures = ["sales_1p", "sales_3p", "units_1p", "units_3p", "glance_views"]
    best = F.max(F.struct(*figures)).alias("m")
    stated = facts.withColumn("tld", F.lower("tld")).groupBy(*key, "loaded_at").agg(best)
    until = F.lead("loaded_at").over(Window.partitionBy(*key).orderBy("loaded_at"))
    held = stated.select(*key, "m.*", dates_up_to(F.col("loaded_at")).alias("start"),
                         F.when(until.isNull(), len(days)).otherwise(dates_up_to(until)).alias("end")).where("start < end")
    changes = held.select("tld", "week_beginning", *figures, F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("sign")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("sign")))).alias("c"))
    market = ["tld", "week_beginning"]
    # Per figure also how many known rows have it: a sum over none of them is NULL.
    steps = changes.groupBy(*market, "c.at").agg(
        F.sum("c.sign").alias("products"), *(F.sum(F.col(f) * F.col("c.sign")).alias(f) for f in figures),
        *(F.sum(F.when(F.col(f).isNotNull(), F.col("c.sign"))).alias(f"n_{f}") for f in figures))
    by_date = Window.partitionBy(*market).orderBy("at")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kinds = {"sales_1p": "decimal(18,2)", "sales_3p": "decimal(18,2)"}
    totals = steps.select(
        *market, "at", F.coalesce(F.lead("at").over(by_date), F.lit(len(days))).alias("next"),
        F.sum("products").over(so_far).alias("products"),
        *(F.when(F.sum(f"n_{f}").over(so_far) > 0, F.sum(f).over(so_far)).cast(kinds.get(f, "long")).alias(f)
          for f in figures))
    return totals.where("products > 0 AND at < next").select(
        F.explode(F.slice(asked, F.col("at") + 1, F.col("next") - F.col("at"))).alias("as_of"),
        *market, "products", *figures)


def client_products(accounts: DataFrame, catalog: DataFrame) -> DataFrame:
    """(client_id, asin, tld): what each active, external, undeleted client lists, once
    each, with the client's market in lower case."""
    clients = accounts.where(_external()).select(
        F.col("id").alias("client_id"), F.lower("tld").alias("tld")).distinct()
    return catalog.select("client_id", "asin").join(clients, "client_id").distinct()


def product_sales(facts: DataFrame, last_week: str, weeks: int = 52) -> DataFrame:
    """(tld, asin, sales): first- and third-party sales over the ``weeks`` weeks ending at
    ``last_week``, by the latest statement of each week; missing figures count as 0."""
    sold = F.coalesce("sales_1p", F.lit(0)) + F.coalesce("sales_3p", F.lit(0))
    return (latest_weekly_facts(trailing_weeks(facts, last_week, weeks)).groupBy("tld", "asin")
            .agg(F.sum(sold).cast("decimal(18,2)").alias("sales")))


def client_weekly_report(accounts: DataFrame, catalog: DataFrame, facts: DataFrame) -> DataFrame:
    """Per client and week, the sales of its catalogue in its own market and their
    share of that market's sales (NULL where the market sold nothing).

    Clients are the active, external, undeleted accounts.  A product counts once
    per client however often it is listed, and fully for each client that lists it."""
    products = client_products(accounts, catalog)
    latest = latest_weekly_facts(facts)
    sold = (latest.join(products, ["asin", "tld"]).groupBy("client_id", "tld", "week_beginning")
            .agg(F.count(F.lit(1)).alias("products"), _sum_money("sales_1p"), _sum_money("sales_3p"),
                 *[F.sum(c).cast("long").alias(c) for c in ("units_1p", "units_3p", "glance_views")]))

    def both() -> Column:
        return F.coalesce("sales_1p", F.lit(0)) + F.coalesce("sales_3p", F.lit(0))

    market = weekly_market_totals(latest).select("tld", "week_beginning", both().alias("_market"))
    share = F.try_divide(both().cast("double"), F.col("_market").cast("double"))
    return sold.join(market, ["tld", "week_beginning"]).select(
        "client_id", "week_beginning", "tld", "products", "sales_1p", "sales_3p", "units_1p",
        "units_3p", "glance_views", share.alias("market_share"))


def approx_tag_reach(tags_table: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products per (market, tag), from mergeable
    HyperLogLog++ sketches; the set of (market, tag) rows is exact."""
    return (tags_table.where(F.col("tag").isNotNull())
            .groupBy("tld", "tag")
            .agg(F.greatest(F.approx_count_distinct("asin", rsd), F.lit(1))
                 .cast("long").alias("products_est")))
