"""A payment provider's statement against the recorded payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_payments(payments: DataFrame, statement: DataFrame) -> DataFrame:
    """Find each statement line's payment by either of its ids, and say what doesn't agree.

    ``statement``: reference, amount. A line's payment is the one whose id or provider_txn_id equals the
    reference; of several, that with the smallest id. Returns a row per line and one per confirmed payment
    without a line. result: not_in_statement, not_in_ledger, amount_differs (or is missing on either side),
    unconfirmed or matched."""
    ledger = payments.select(F.col("id").alias("payment_id"), F.col("amount_usd").alias("ledger_amount"), "status", "provider_txn_id")
    either = ledger.select("*", F.explode(F.array_distinct(F.array("payment_id", "provider_txn_id"))).alias("reference")).filter("reference is not null")
    found = either.groupBy("reference").agg(F.min_by(F.struct("payment_id", "ledger_amount", "status"), "payment_id").alias("p")).select("reference", "p.*")
    lines = statement.select("reference", F.col("amount").alias("statement_amount")).join(found, "reference", "left")
    result = (F.when(F.col("payment_id").isNull(), "not_in_ledger")
              .when(~F.coalesce(F.col("statement_amount") == F.col("ledger_amount"), F.lit(False)), "amount_differs")
              .when(~F.coalesce(F.col("status") == "confirmed", F.lit(False)), "unconfirmed").otherwise("matched"))
    columns = ("reference", "payment_id", "statement_amount", "ledger_amount", "result")
    listed = found.join(statement.select("reference").distinct(), "reference", "left_semi").select("payment_id")
    missing = ledger.filter(F.col("status") == "confirmed").join(listed, "payment_id", "left_anti")
    return lines.withColumn("result", result).select(*columns).unionByName(
        missing.select("payment_id", "ledger_amount", F.lit("not_in_statement").alias("result")), allowMissingColumns=True).select(*columns)
