"""Change data capture for the point-of-sale feed, where each message is a full ticket version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from scoopmart import schemas

_VALUES_STRUCT = f"struct({', '.join(schemas.TICKETS.columns[1:])})"
_VERSION_STRUCT = "struct(sent_at, message_id)"


def get_latest_versions(feed: DataFrame) -> DataFrame:
    """Return each ticket's latest message by ``sent_at``, breaking ties by highest message id."""
    latest_message = expr(
        f"max_by(struct({', '.join(schemas.TICKET_FEED.columns)}), {_VERSION_STRUCT})"
    )
    by_ticket = feed.filter("ticket_id IS NOT NULL").groupBy("ticket_id")
    return by_ticket.agg(latest_message.alias("message")).select("message.*")


def unaddressed(feed: DataFrame) -> DataFrame:
    """Return the deduplicated messages with a null ``ticket_id``."""
    return feed.filter("ticket_id IS NULL").distinct()


def filter_newer_versions(
    stored: DataFrame, updates: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the updates that are newer than the stored version or have no stored ticket.

    ``before`` holds the stored values and is null for a new ticket. ``differs`` is false if the
    values are unchanged. A stored ticket that did not come from the feed is superseded by any
    message. ``passthrough_columns`` lists additional stored columns to include.

    Filter ``stored`` to the ticket ids in ``updates`` first: an outer join cannot broadcast its
    preserved side (``updates``), so all of ``stored`` would be shuffled.
    """
    stored_versions = stored.selectExpr(
        "ticket_id",
        *passthrough_columns,
        f"{_VALUES_STRUCT} AS before",
        f"{_VERSION_STRUCT} AS held_version",
    )
    return (
        stored_versions.join(updates, "ticket_id", "right")
        .filter(f"held_version.sent_at IS NULL OR {_VERSION_STRUCT} > held_version")
        .selectExpr(
            *updates.columns,
            *passthrough_columns,
            "before",
            f"NOT before <=> {_VALUES_STRUCT} AS differs",
        )
    )


def to_signed_deltas(newer_versions: DataFrame) -> DataFrame:
    """Convert ``filter_newer_versions`` output to deltas: ``sign`` -1 for old values, 1 for new."""
    explode_expr = f"explode(map(-1, before, 1, {_VALUES_STRUCT})) AS (sign, version)"
    deltas = newer_versions.filter("differs").selectExpr(explode_expr)
    return deltas.filter("version IS NOT NULL").select("sign", "version.*")
