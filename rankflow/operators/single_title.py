"""Push a single-title report's filter down to the source scans, which Spark can't do by itself."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankflow.operators.impressions import parse_actions
from rankflow.operators.joins import MAX_BROADCAST_BYTES
from rankflow.sources.tables import Sources

_CID_PREFIX_LENGTH = 8


def filter_sources_by_title(sources: Sources, title: str) -> Sources:
    """Filter ``sources`` to one title, preserving its rankings and excluding all other titles.

    Actions and orders are filtered by a join on the title's content ids, so any number of ids
    is supported. Payloads that can't contain any of the ids are dropped before parsing.
    """
    content = sources.content_snapshots.where(F.col("b_title") == title)
    cids = content.select(F.col("cid").alias("own_cid")).dropna()
    estimated_bytes, min_cid_length, *prefix_chars = cids.agg(
        F.zeroifnull(F.sum(F.octet_length("own_cid") + 16)),
        F.zeroifnull(F.min(F.length("own_cid"))),
        *(
            F.collect_set(F.substring("own_cid", i + 1, 1))
            for i in range(_CID_PREFIX_LENGTH)
        ),
    ).first()
    cids = cids.distinct().hint(
        "broadcast" if estimated_bytes <= MAX_BROADCAST_BYTES else "merge"
    )
    actions = sources.app_actions
    if "cid" not in actions.columns:
        actions = actions.where(
            _may_contain_cid(F.col("udf_kv"), prefix_chars[:min_cid_length])
        )
    # With a plain equality or a semi-join, Spark would parse each payload more than once.
    join_condition = F.col("cid").eqNullSafe(F.col("own_cid"))
    return sources.replace(
        content_snapshots=content,
        preference_grades=sources.preference_grades.where(
            F.col("prefer_name") == title
        ),
        app_actions=parse_actions(actions).join(cids, join_condition).drop("own_cid"),
        trade_orders=sources.trade_orders.join(cids, join_condition, "left_semi"),
    )


def _may_contain_cid(payload: Column, prefix_chars: Sequence[Sequence[str]]) -> Column:
    """Check whether a payload contains an escape sequence or a cid with a matching prefix.

    ``prefix_chars`` lists the allowed characters at each position of the prefix. The regex
    starts with the literal key so that the search can skip most of the payload.
    """
    char_classes = (
        "".join(rf"\x{{{ord(char):x}}}" for char in chars) for chars in prefix_chars
    )
    prefix_pattern = "".join(f"[{char_class}]" for char_class in char_classes)
    return payload.contains("\\") | payload.rlike(rf'"cid"\s*:\s*"?{prefix_pattern}')
