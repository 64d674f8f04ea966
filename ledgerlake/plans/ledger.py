"""The warehouse's derived tables over one set of feeds, as lazy DataFrames.

``Ledger`` wires the typing, routing, suppression and cleaning steps together.
Nothing runs until a report or a write asks for rows; each property is one
logical plan that Catalyst optimises with the report that reads it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans import clean as C
from ledgerlake.plans import dimensions as D
from ledgerlake.plans import raw as R
from ledgerlake.schemas import CANCELLATION_COLUMNS, RATE_COLUMNS, REJECT_COLUMNS, TRANSACTION_COLUMNS
from ledgerlake.session import written
from ledgerlake.sources.feeds import Feeds


class Ledger:
    """Raw, clean and dimension tables derived from the delivered feeds."""

    def __init__(self, feeds: Feeds):
        self.feeds = feeds

    def store_messages(self) -> Ledger:
        """Write the routed messages once, for jobs that read them in several steps; call it before any other use."""
        self.messages = written(self.messages, "messages")
        return self

    # --- dimensions ---------------------------------------------------------------
    @cached_property
    def users(self) -> DataFrame:
        return D.users(self.feeds.user_directory)

    @cached_property
    def test_users(self) -> DataFrame:
        return D.test_users(self.feeds.test_accounts)

    @cached_property
    def promo_codes(self) -> DataFrame:
        return D.promo_codes(self.feeds.promo_catalog)

    # --- topic ----------------------------------------------------------------------
    @cached_property
    def messages(self) -> DataFrame:
        """Distinct topic messages, classified and routed."""
        return R.classify_messages(self.feeds.topic_messages)

    @cached_property
    def topic_transactions(self) -> DataFrame:
        return R.topic_transactions(self.messages)

    @cached_property
    def topic_cancellations(self) -> DataFrame:
        return R.topic_cancellations(self.messages)

    @cached_property
    def topic_rates(self) -> DataFrame:
        return R.topic_rates(self.messages)

    # --- files ----------------------------------------------------------------------
    @cached_property
    def file_transactions(self) -> DataFrame:
        return R.file_transactions(self.feeds.slot_transactions)

    @cached_property
    def file_cancellations_parsed(self) -> DataFrame:
        return R.file_cancellations_parsed(self.feeds.daily_cancellations)

    @cached_property
    def file_cancellations(self) -> DataFrame:
        """Parsed file cancellations of days the topic did not already deliver."""
        parsed = self.file_cancellations_parsed.filter(F.col("cancelled_at").isNotNull())
        return R.without_streamed_days(parsed, self.topic_cancellations).select(*CANCELLATION_COLUMNS)

    @cached_property
    def file_rates(self) -> DataFrame:
        typed = R.file_rates(self.feeds.daily_rates)
        return R.without_streamed_days(typed, self.topic_rates).select(*RATE_COLUMNS)

    # --- raw tables -----------------------------------------------------------------
    @cached_property
    def raw_transactions(self) -> DataFrame:
        """File and topic transaction rows, duplicates kept."""
        return self.file_transactions.select(*TRANSACTION_COLUMNS).unionByName(
            self.topic_transactions.select(*TRANSACTION_COLUMNS))

    @cached_property
    def cancellations(self) -> DataFrame:
        return self.file_cancellations.unionByName(self.topic_cancellations)

    @cached_property
    def rates(self) -> DataFrame:
        return self.file_rates.unionByName(self.topic_rates)

    @cached_property
    def rejects(self) -> DataFrame:
        return R.topic_rejects(self.messages).unionByName(
            R.file_cancellation_rejects(self.file_cancellations_parsed)).select(*REJECT_COLUMNS)

    # --- clean ------------------------------------------------------------------------
    @cached_property
    def valid_versions(self) -> DataFrame:
        return C.valid_versions(self.raw_transactions, self.users)

    @cached_property
    def clean(self) -> DataFrame:
        return C.current_versions(self.valid_versions)
