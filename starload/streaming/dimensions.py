"""Customer history kept up to date from streams of account and person edits.

Each micro-batch holds (customer id, extract day) pairs touched by an edit:
an edited account directly, an edited person through the accounts of that
extract that point to it. The touched accounts are restaged with the people,
stores and territories of their extract and applied as upserts: new members
open a version and changed members close the old one and open a new one. A
micro-batch is not a full snapshot, so members it does not mention stay
open. The history is written as one unit per batch and logged under the
batch id, so a replayed batch is applied once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.dates import OPEN_KEY
from starload.operators.scd2 import accepted_members, scd2_merge
from starload.plans.star import CUSTOMER
from starload.plans.staging import stage_customers
from starload.plans.warehouse import Unit, Warehouse
from starload.sources.extracts import Sources


def _part():
    return F.when(F.col("ValidTo") == F.lit(OPEN_KEY), F.lit("open")).otherwise(F.lit("closed"))


class CustomerUpserts:
    """``foreachBatch`` handler applying account edits to customer history."""

    TABLE = "DimCustomer"

    def __init__(self, src: Sources, history: Warehouse):
        self.src = src
        self.history = history

    def seed(self, dimension: DataFrame) -> None:
        """Start the history from an existing customer dimension (batch key -1)."""
        if self.history.units(self.TABLE):
            return
        run = self.history.new_run_id()
        w = self.history.write_unit(self.TABLE, -1, run, dimension.select(*CUSTOMER.history_columns), _part(), key="C_ID")
        self.history.commit(Unit(self.TABLE, -1, run, w.kept, 0, None, w.max_key, w.closed))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.history.is_logged(self.TABLE, batch_id):
            return
        edits = batch.where(F.col("customer_id").isNotNull() & F.col("extract_date").isNotNull()).persist()
        try:
            last = self.history.last_unit(self.TABLE)
            # Closed versions stay in earlier units; this batch writes what it
            # closes and what is open after it.
            history = self.history.open_versions(self.TABLE)
            after = last.max_key or 0
            # One row per extract day in the batch: a handful of values.
            days = sorted(r[0] for r in edits.select("extract_date").distinct().collect())
            for day in days:
                touched = edits.where(F.col("extract_date") == F.lit(day)).select("customer_id").distinct()
                accounts = self.src.extract("customer_account", day).join(touched, "customer_id", "left_semi")
                members = accepted_members(stage_customers(self.src, day, accounts), CUSTOMER)
                history = scd2_merge(history, members, CUSTOMER, day, after=after, close_missing=False)
                history = history.checkpoint()
                after = max(after, history.agg(F.max("C_ID")).first()[0] or 0)
            run = self.history.new_run_id()
            w = self.history.write_unit(
                self.TABLE, batch_id, run, history.select(*CUSTOMER.history_columns), _part(), key="C_ID"
            )
        finally:
            edits.unpersist()
        self.history.commit(Unit(self.TABLE, batch_id, run, w.kept, 0, None, w.max_key, w.closed))


def customer_edits(src: Sources, accounts: DataFrame, people: DataFrame) -> DataFrame:
    """(customer id, extract day) pairs touched by streamed account or person edits.

    Person edits reach customers through a stream-static join with the
    account extracts.
    """
    from_accounts = accounts.select("customer_id", "extract_date")
    links = src.valid("customer_account").select(
        "customer_id", F.col("person_id").alias("business_entity_id"), "extract_date"
    )
    from_people = people.select("business_entity_id", "extract_date").join(
        links, ["business_entity_id", "extract_date"]
    ).select("customer_id", "extract_date")
    return from_accounts.unionByName(from_people)
