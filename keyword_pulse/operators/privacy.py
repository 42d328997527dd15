"""Deletion and location-removal notices applied to stored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_privacy_notices(posts: DataFrame, notices: DataFrame, *, post_key: str = "post_id") -> DataFrame:
    """Posts without the deleted ones, and without the places whose removal was asked for.

    ``notices`` has ``notice, post_id, user_id, up_to_post_id``; ``post_key``
    names the column of ``posts`` that its post ids refer to.  ``delete`` drops
    every row of its post; ``scrub_geo`` empties the place of its user's posts
    up to ``up_to_post_id``.  When a notice arrived doesn't matter, repeats change nothing,
    and notices without a needed id are ignored.
    """
    n = notices.withColumnsRenamed({"post_id": "_post", "user_id": "_user"})
    deleted = n.where("notice = 'delete' AND _post IS NOT NULL").select("_post").distinct()
    scrubbed = n.where("notice = 'scrub_geo' AND _user IS NOT NULL").groupBy("_user").agg(F.max("up_to_post_id").alias("_up_to"))
    kept = posts.join(deleted, F.col(post_key) == F.col("_post"), "left_anti").join(
        scrubbed, F.col("user_id") == F.col("_user"), "left"
    )
    shown = ~F.coalesce(F.col(post_key) <= F.col("_up_to"), F.lit(False))
    return kept.select(
        "post_id", "received_at", "user_id", "text",
        F.when(shown, F.col("place.country_code")).alias("country_code"),
        F.when(shown, F.col("place.full_name")).alias("place_name"),
    )
