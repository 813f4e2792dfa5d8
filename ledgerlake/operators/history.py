"""What the ledger's latest-version view hides: past states, late loads, balances over time, refresh drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.balance import cleared_elements, reported_amount
from ledgerlake.operators.ledger import latest_txns
from ledgerlake.operators.settings import DEFAULT_SETTINGS, HouseSettings
from ledgerlake.sources.sinks import written


def status_intervals(raw: DataFrame) -> DataFrame:
    """One validity interval per transaction and status, from the load times of its versions.

    Rows that repeat a key's load time are copies. A status that returns later starts a new interval.
    """
    versions = raw.groupBy("txn_key", F.col("transaction_loaded_at").alias("at")).agg(F.min("status").alias("status"))
    by_time = Window.partitionBy("txn_key").orderBy("at")
    starts = (F.row_number().over(by_time) == 1) | ~F.col("status").eqNullSafe(F.lag("status").over(by_time))
    runs = (versions.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(by_time))
            .groupBy("txn_key", "run").agg(F.min("status").alias("status"), F.min("at").alias("valid_from"),
                                           F.count("*").alias("versions")))
    following = F.lead("valid_from").over(Window.partitionBy("txn_key").orderBy("run"))
    return runs.withColumn("valid_to", following).select(
        "txn_key", "status", "valid_from", "valid_to", "versions", F.col("valid_to").isNull().alias("is_current"))


def missed_loads(raw: DataFrame, every: str = "1 hour", offset: str = "30 minutes") -> DataFrame:
    """Keys whose newest version no scheduled refresh ever loads, because the load-time mark had passed it.

    A run reads what was synced by then and loads what is newer than all it
    loaded before. Its mark is therefore the newest load time synced by the run
    before: a running maximum over the runs, a series as long as the time span.
    """
    first_run = F.window(F.col("synced_at") - F.expr("INTERVAL '0.000001' SECOND"), every, startTime=offset)["end"]
    rows = raw.select("txn_key", "transaction_loaded_at", "synced_at", first_run.alias("run"))
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    marks = (rows.groupBy("run").agg(F.max("transaction_loaded_at").alias("newest"))
             .select("run", F.max("newest").over(before).alias("mark")))
    loaded = F.col("mark").isNull() | (F.col("transaction_loaded_at") > F.col("mark"))
    per_key = rows.join(marks, "run").withColumn("loaded", loaded).groupBy("txn_key").agg(
        F.max(F.struct("transaction_loaded_at", "loaded", "synced_at", "run")).alias("newest"),
        F.max(F.when(F.col("loaded"), F.col("transaction_loaded_at"))).alias("held_loaded_at"))
    return per_key.where(~F.col("newest.loaded")).select(
        "txn_key", F.col("newest.transaction_loaded_at").alias("newest_loaded_at"), "newest.synced_at",
        F.col("newest.run").alias("passed_at"), "held_loaded_at",
        F.when(F.col("held_loaded_at").isNull(), "missing").otherwise("stale").alias("outcome"))


def _reported_balances(raw: DataFrame, settings: HouseSettings, *more: str) -> DataFrame:
    """Cleared rows of an account, by booking time, with the first cleared balance that each reports, if any."""
    columns = ["account_id", "txn_key", "booking_date_time", *more]
    rows = latest_txns(raw.select("transaction_loaded_at", "status", "issuer", "balance", *columns))
    rows = rows.where((F.col("status") == "CLEARED") & (F.col("issuer") == settings.issuer)
                      & F.col("account_id").isNotNull() & F.col("booking_date_time").isNotNull())
    element = F.get(F.filter(cleared_elements(F.col("balance")), lambda e: reported_amount(e).isNotNull()), F.lit(0))
    return rows.select(*columns, element.alias("e")).select(
        *columns, F.col("e.amount.currency").alias("currency"), reported_amount(F.col("e")).alias("balance"))


def daily_funds(raw: DataFrame, settings: HouseSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per currency and day, the sum of all accounts' latest reported cleared balances.

    Each account is reduced to its last balance of a day before anything is
    ordered by time. A day's total then changes by what these balances add and
    what they replace, and holds until the next change.
    """
    balances = _reported_balances(raw, settings).where("balance is not null")
    closing = balances.groupBy("account_id", "currency", F.to_date("booking_date_time").alias("day")).agg(
        F.max(F.struct("booking_date_time", "txn_key", "balance"))["balance"].alias("balance"))
    replaced = F.lag("balance").over(Window.partitionBy("account_id", "currency").orderBy("day"))
    # Summed as separate terms: a difference of two such decimals would lose a digit.
    changes = closing.withColumn("replaced", replaced).select(
        "currency", "day", F.col("replaced").isNull().cast("long").alias("opened"), F.explode(F.array("balance", -F.col("replaced"))).alias("change"))
    daily = changes.groupBy("currency", "day").agg(
        F.sum(F.when(F.col("change").isNotNull(), F.col("opened"))).alias("opened"), F.sum("change").alias("change"))
    by_day = Window.partitionBy("currency").orderBy("day")
    last_day = F.max("day").over(Window.partitionBy(F.lit(0)))
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.col("last_day"))
    totals = daily.withColumn("last_day", last_day).select(
        "currency", F.sum("opened").over(by_day).alias("accounts"), F.sum("change").over(by_day).alias("total_balance"),
        "day", until.alias("until"))
    return totals.select(F.explode(F.sequence("day", "until")).alias("day"), "currency", "accounts",
                         F.col("total_balance").cast("decimal(38,9)").alias("total_balance"))


def balance_movements(raw: DataFrame, settings: HouseSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per account, currency and day: how the closing balance moved, and how much of it the booked amounts explain.

    A day's closing row is its last one that reports a balance in the currency.
    Amounts booked up to it belong to this closing, later ones to the next. They
    are added up per day before anything is ordered, so an account's series is
    as long as its days, however many rows it has. The first closing of an
    account has nothing to compare with and is left out.
    """
    rows = written(_reported_balances(raw, settings, "credit_debit_indicator", "amount_amount", "amount_currency")
                   .withColumn("day", F.to_date("booking_date_time")), "reported_balances")
    series = ["account_id", "currency"]
    place = F.struct("booking_date_time", "txn_key")
    closing = rows.where("balance is not null").groupBy(*series, "day").agg(
        F.max(place).alias("closed"), F.max_by("balance", place).alias("balance"))
    amount = F.coalesce(F.when(F.col("credit_debit_indicator") == "DEBIT", -F.col("amount_amount")).otherwise(F.col("amount_amount")), F.lit(0))
    amounts = rows.select("account_id", F.col("amount_currency").alias("currency"), "day", place.alias("place"), amount.cast("decimal(18,2)").alias("amount"))
    same = (amounts["account_id"] == closing["account_id"]) & (amounts["day"] == closing["day"]) & amounts["currency"].eqNullSafe(closing["currency"])
    moved = (amounts.join(closing, same, "left")
             .select(*[amounts[c] for c in (*series, "day", "amount")], F.coalesce(F.col("place") > F.col("closed"), F.lit(True)).cast("int").alias("later"))
             .groupBy(*series, "day", "later").agg(F.sum("amount").alias("amount"), F.count("*").alias("n_rows")))
    parts = moved.unionByName(closing.drop("closed").withColumn("later", F.lit(0)), allowMissingColumns=True)
    by_day = Window.partitionBy(*series).orderBy("day")
    closings = (parts.withColumn("closing", F.count("balance").over(by_day) + F.col("later"))
                .groupBy(*series, "closing").agg(F.max(F.when(F.col("balance").isNotNull(), F.col("day"))).alias("day"), F.max("balance").alias("closing_balance"),
                                                 F.coalesce(F.sum("amount"), F.lit(0)).alias("movement"), F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"))
                .where("day is not null"))
    before = F.lag("closing_balance").over(Window.partitionBy(*series).orderBy("closing"))
    # Reported balances have at most 27 digits before the point. Within 36 digits, differences stay exact.
    money = [F.col(c).cast("decimal(36,9)") for c in ("closing_balance", "opening_balance", "movement")]
    return closings.withColumn("opening_balance", before).where("closing > 1").select(
        *series, "day", "opening_balance", "closing_balance", F.col("movement").cast("decimal(38,9)").alias("movement"), "n_rows",
        (money[0] - money[1] - money[2]).cast("decimal(38,9)").alias("difference"))


def table_drift(refreshed: DataFrame, rebuilt: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keys on which two versions of a table disagree, and in which of ``columns``.

    A key may have several rows. Per column, the hashes of one table's values
    count positive and the other's negative: they cancel out when both hold the
    same values equally often, whatever the order, and no rows are gathered.
    """
    columns = sorted(columns)
    both = refreshed.select(*columns, F.lit(1).alias("_sign")).unionByName(rebuilt.select(*columns, F.lit(-1).alias("_sign")))
    signed = both.select(F.col(key).alias("_key"), "_sign", *[
        (F.xxhash64(c).cast("decimal(20,0)") * F.col("_sign")).alias(c) for c in columns])
    sums = signed.groupBy("_key").agg(F.count_if(F.col("_sign") == 1).alias("incremental_rows"), F.count_if(F.col("_sign") == -1).alias("full_rows"),
                                      *[F.sum(c).alias(c) for c in columns])
    changed = F.array_compact(F.array(*[F.when(F.col(c) != 0, F.lit(c)) for c in columns]))
    status = F.when(F.col("full_rows") == 0, "extra").when(F.col("incremental_rows") == 0, "missing").otherwise("changed")
    return sums.where(F.size(changed) > 0).select(
        F.col("_key").alias(key), status.alias("status"), "incremental_rows", "full_rows",
        F.when(status == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
