"""Prescriber profiles kept up to date from a feed of numbered changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.plans import reports
from rxmart.plans.refresh import GOLD_COMMENTS, SILVER_COMMENTS, store_all
from rxmart.plans.totals import current_totals
from rxmart.sources.tables import TableStore

CHANGES = "prescriber_changes"


def latest_changes(changes: DataFrame) -> DataFrame:
    """The change with the highest number of every prescriber; rows without an id are left out."""
    rest = [c for c in changes.columns if c not in ("prescriber_id", "change_number")]
    last = F.max(F.struct("change_number", *rest)).alias("last")
    return changes.where("prescriber_id is not null").groupBy("prescriber_id").agg(last).select("prescriber_id", "last.*")


def apply_changes(profiles: DataFrame, latest: DataFrame) -> DataFrame:
    """``profiles`` with each prescriber's latest change in place of the profile it had."""
    kept = profiles.join(latest, "prescriber_id", "left_anti")
    return kept.unionByName(latest.where("not deleted").select(profiles.columns))


def apply_profile_feed(store: TableStore, feed: DataFrame) -> dict[str, DataFrame]:
    """Apply new, changed and deleted profiles to ``sl_prescriber``, and update and return the two reports that use them.

    ``feed`` has the columns of ``sl_prescriber``, a ``change_number`` and ``deleted``
    (if true, only the id and number count). Of the changes of a prescriber the highest number
    holds, in whatever order and however often they arrive: the table ``prescriber_changes``
    keeps the latest, deletions included, so a late change can't undo a newer one. A full refresh
    brings back the extract's profiles until the next feed, an empty one too, is applied.

    Reports read stored totals and no sales again. A stop at any point is mended by applying the feed again.
    """
    profiles = store.read("sl_prescriber")
    feed = feed.select(*profiles.columns, "change_number", F.coalesce("deleted", F.lit(False)).alias("deleted"))
    known = store.read(CHANGES).select(feed.columns) if store.exists(CHANGES) else feed.limit(0)
    latest = store.write(latest_changes(known.unionByName(feed)), CHANGES, "Latest change of every changed prescriber profile")
    current = store.write(apply_changes(profiles, latest), "sl_prescriber", SILVER_COMMENTS["sl_prescriber"])
    sales, products = current_totals(store).repartition("prescriber_id"), store.read("sl_product_master")
    return store_all(store, {
        "g_product_sales_by_specialty": reports.g_product_sales_by_specialty(sales, current, products),
        "g_top5_physicians_by_city": reports.g_top5_physicians_by_city(sales, current, store.read("sl_prescriber_address")),
    }, GOLD_COMMENTS)
