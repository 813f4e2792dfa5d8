"""Money that moves between accounts: a company's own transfers, and payments that return to where they came from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.times import ntz
from ledgerlake.operators.ledger import latest_txns
from ledgerlake.operators.settings import DEFAULT_SETTINGS, HouseSettings
from ledgerlake.sources.sinks import written

OWN_TRANSFER_TYPES = ["OWN_ACCOUNT_TRANSFER", "INTERNAL_BOOK_TRANSFER"]
HOUR = 3_600_000_000
#: Width of an amount band, as a logarithm. Amounts within a tenth of each other are at most two bands apart.
BAND = 0.1


def booked_at() -> Column:
    """Booking time in microseconds."""
    return F.timestamp_diff("MICROSECOND", ntz("1970-01-01 00:00:00"), F.col("booking_date_time"))


def _nearest(legs: DataFrame, reach: int) -> DataFrame:
    """``legs`` that have a leg of the other side within ``reach``, with the nearest one (ties: the smaller key).

    Time is cut into blocks as long as ``reach``, and each leg is copied to the
    blocks next to its own. So one company that moves one amount very often is
    still dealt over many tasks.
    """
    group = ["company_id", "amount", "currency", "block"]
    rows = (legs.withColumn("away", F.explode(F.array(*map(F.lit, (-1, 0, 1)))))
            .withColumn("block", F.floor(F.col("at") / reach) + F.col("away")).repartition(*group))
    found = []
    for name, time in (("earlier", F.col("at")), ("later", -F.col("at"))):
        # The last leg of a side may be of the same account; then the last one of any other account counts.
        one_side = Window.partitionBy(*group, "debit").orderBy(time, F.col("txn_key").desc())
        rows = rows.withColumn("last", F.lag(F.struct("at", "txn_key", "account_id")).over(one_side))
        changed = F.when(F.col("last.account_id") != F.col("account_id"), F.col("last"))
        rows = rows.withColumn("other", F.last(changed, ignorenulls=True).over(one_side.rowsBetween(Window.unboundedPreceding, 0)))
        leg = F.struct(time.alias("time"), (-F.col("txn_key")).alias("order"), "at", "txn_key", "account_id", "other")
        so_far = Window.partitionBy(*group).orderBy(time).rangeBetween(Window.unboundedPreceding, 0)
        rows = rows.withColumn(name, F.when(F.col("debit"), F.max(F.when(~F.col("debit"), leg)).over(so_far))
                               .otherwise(F.max(F.when(F.col("debit"), leg)).over(so_far)))
        own = F.col(f"{name}.account_id") == F.col("account_id")
        at, key = (F.when(own, F.col(f"{name}.other.{c}")).otherwise(F.col(f"{name}.{c}")) for c in ("at", "txn_key"))
        found.append(F.when(F.abs(at - F.col("at")) <= reach, F.struct(F.abs(at - F.col("at")).alias("gap"), key.alias("key"))))
    return rows.where("away = 0").select(*legs.columns, F.array_min(F.array(*found)).alias("nearest")).where("nearest is not null")


def own_transfer_pairs(raw: DataFrame, hours: int = 48, settings: HouseSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Debit and credit of each transfer between two accounts of one company, and legs without a counterpart.

    Legs fit if company, amount and currency are equal, the accounts differ and
    at most ``hours`` lie between them; a null fits nothing. Each leg is used
    once, nearest legs first (ties: smaller debit key, then smaller credit key).

    Works in turns: two legs that are each other's nearest are a pair in any
    case, so all such pairs are taken at once, and the rest looks again. The
    nearest legs of all always are such a pair, so every turn makes progress.
    """
    rows = latest_txns(raw.select("txn_key", "transaction_loaded_at", "status", "issuer", "type", "credit_debit_indicator", "company_id",
                                  "account_id", "amount_amount", "amount_currency", "booking_date_time"))
    legs = written(rows.where((F.col("status") == "CLEARED") & (F.col("issuer") == settings.issuer) & F.col("type").isin(OWN_TRANSFER_TYPES)
                              & F.col("credit_debit_indicator").isin("DEBIT", "CREDIT"))
                   .select("txn_key", "company_id", "account_id", F.col("amount_amount").alias("amount"), F.col("amount_currency").alias("currency"),
                           booked_at().alias("at"), (F.col("credit_debit_indicator") == "DEBIT").alias("debit")), "transfer_legs")
    about = ["company_id", "amount", "currency"]
    free, pairs = legs.dropna(), []
    while True:
        looking = written(_nearest(free, hours * HOUR), "nearest_legs")
        if looking.isEmpty():
            break
        key, nearest = F.col("txn_key"), F.col("nearest.key")
        mutual = (looking.groupBy(F.when(F.col("debit"), key).otherwise(nearest).alias("debit_txn_key"),
                                  F.when(F.col("debit"), nearest).otherwise(key).alias("credit_txn_key"), *about)
                  .agg(F.count("*").alias("n"), F.min("nearest.gap").alias("gap")).where("n = 2").drop("n"))
        pairs.append(written(mutual, "transfer_pairs"))
        free = looking.drop("nearest").join(_keys(pairs[-1]), "txn_key", "left_anti")
    single = F.when(F.col("debit"), "debit_only").otherwise("credit_only")
    gap = F.lit(None).cast("long")
    if pairs:
        paired = reduce(DataFrame.unionByName, pairs)
        legs = legs.join(_keys(paired), "txn_key", "left_anti")
    left = legs.select(F.when(F.col("debit"), F.col("txn_key")).alias("debit_txn_key"), F.when(~F.col("debit"), F.col("txn_key")).alias("credit_txn_key"),
                       *about, gap.alias("gap_seconds"), single.alias("status"))
    if not pairs:
        return left
    return left.unionByName(paired.select("debit_txn_key", "credit_txn_key", *about, F.floor(F.col("gap") / 1_000_000).alias("gap_seconds"), F.lit("paired").alias("status")))


def _keys(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("debit_txn_key", "credit_txn_key")).alias("txn_key"))


def circular_flows(raw: DataFrame, most: int = 4, days: int = 7, settings: HouseSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Payments that pass through other accounts and return to the first payer: circles of 2 to ``most`` payments.

    Each payment of a circle is made by the account that the one before paid,
    later than that one, within ``days`` of the first and within a tenth of its
    amount. No account but the first occurs twice. The two ledger rows of one
    payment count once, by the smaller key.

    Paths grow by joins on account, currency, stretch of time and amount band, so
    a busy account's payments meet only those near in time and amount. Only
    payments whose payer gets a matching one later start a path.
    """
    span = days * 24 * HOUR
    rows = latest_txns(raw.select("txn_key", "transaction_loaded_at", "status", "issuer", "amount_amount", "amount_currency", "booking_date_time",
                                  "debtor_account_identification", "creditor_account_identification"))
    payer, payee, amount = F.col("debtor_account_identification"), F.col("creditor_account_identification"), F.col("amount_amount")
    real = ((F.col("status") == "CLEARED") & (F.col("issuer") == settings.issuer) & (amount > 0) & F.col("amount_currency").isNotNull()
            & F.col("booking_date_time").isNotNull() & (payer != "") & (payee != "") & (payer != payee))
    payments = written(rows.where(real).groupBy(payer.alias("payer"), payee.alias("payee"), amount.alias("amount"), F.col("amount_currency").alias("currency"), "booking_date_time")
                       .agg(F.min("txn_key").alias("txn_key")).withColumn("at", booked_at())
                       .withColumn("stretch", F.floor(F.col("at") / span)).withColumn("band", F.floor(F.log("amount") / BAND)), "payments")
    following = payments.select(*[F.col(c).alias(f"next_{c}") for c in payments.columns])

    def onward(paths: DataFrame, back: bool, how: str = "inner") -> DataFrame:
        """``paths`` with each payment that may follow: ``back`` to the first payer, or to an account not yet met."""
        near = paths.withColumn("stretch", F.explode(F.array_distinct(F.array(F.floor(F.col("at") / span), F.floor((F.col("first_at") + span) / span)))))
        near = near.withColumn("band", F.explode(F.sequence(F.floor(F.log(F.col("first_amount") * 0.9) / BAND - 1e-6), F.floor(F.log(F.col("first_amount") * 1.1) / BAND + 1e-6))))
        fits = ((F.col("next_currency") == F.col("currency")) & (F.col("next_stretch") == F.col("stretch")) & (F.col("next_band") == F.col("band"))
                & (F.col("next_at") > F.col("at")) & (F.col("next_at") <= F.col("first_at") + span)
                & (F.col("next_amount") * 10 >= F.col("first_amount") * 9) & (F.col("next_amount") * 10 <= F.col("first_amount") * 11))
        if how == "left_semi":
            return near.join(following, fits & (F.col("next_payee") == F.get("accounts", F.lit(0))), how).select(*paths.columns).distinct()
        fits &= F.col("next_payer") == F.element_at("accounts", -1)
        fits &= (F.col("next_payee") == F.get("accounts", F.lit(0))) if back else ~F.array_contains("accounts", F.col("next_payee"))
        return near.join(following, fits).select(
            "currency", "first_at", "first_amount", "first_booked", F.col("next_at").alias("at"), F.col("next_amount").alias("amount"), F.col("next_booking_date_time").alias("booked"),
            F.concat("accounts", F.array("next_payee")).alias("accounts"), F.concat("keys", F.array("next_txn_key")).alias("keys"))

    paths = payments.select("currency", F.col("at").alias("first_at"), F.col("amount").alias("first_amount"), F.col("booking_date_time").alias("first_booked"), "at", "amount",
                            F.col("booking_date_time").alias("booked"), F.array("payer", "payee").alias("accounts"), F.array("txn_key").alias("keys"))
    paths, circles = written(onward(paths, True, "left_semi"), "payment_paths"), []
    for n in range(2, most + 1):
        circles.append(onward(paths, back=True))
        if n < most:
            paths = written(onward(paths, back=False), "payment_paths")
    return reduce(DataFrame.unionByName, circles).select(
        F.array_join(F.col("keys").cast("array<string>"), ",").alias("txn_keys"), F.get("accounts", F.lit(0)).alias("account"), F.size("keys").alias("n_payments"), "currency",
        F.col("first_booked").alias("first_at"), F.col("booked").alias("last_at"), F.col("first_amount").alias("amount"), F.col("amount").alias("returned_amount"))
