"""Connect large groups of near-duplicates using one comparison per set.

A MinHash band bucket is *oversized* if it has more sets than fit in a block (see ``tiles``). Each of
its sets is compared with a central representative, its *hub*. Sets that link to the same hub form a
*star*: they are already connected, so no tile is needed between them. They are still compared with
every candidate outside their star, as are sets that do not match their hub. Hub selection therefore
affects only performance, not results.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, explode, expr

from jamcast.llm import tiles
from jamcast.llm.words import slice_text_batches
from jamcast.operators.joins import broadcast_if_small, semi_join_keys, skew_aware_join
from jamcast.storage.scratch import MeasuredFrame, Workspace, checkpoint_with_metrics


def find_spokes(
    sets: DataFrame, texts: DataFrame, to_sets: Callable, are_linked: Callable
) -> MeasuredFrame:
    """Return ``node`` and ``hub`` for each set (``node``, ``bands``, ``centrality``) that links to its hub.

    A set's hub is the most central set in its largest band bucket. An original document has all the
    bands common among its variants, so they get the same hub regardless of which of those bands their
    edits left unchanged. ``texts`` holds the ``text`` of each ``node``. ``to_sets`` and ``are_linked``
    are the same callbacks that ``link_tiles`` takes.
    """
    node_bands = sets.select("node", "centrality", explode("bands").alias("band"))
    buckets = node_bands.groupBy("band").agg(
        count("*").alias("sets"), expr("max(struct(centrality, node)).node AS hub")
    )
    hubs = checkpoint_with_metrics(buckets.where(col("sets") > tiles.MAX_BLOCK_SETS))
    if not hubs.rows:
        return hubs.part("hub AS node", "hub", where="false")

    candidate_hubs = skew_aware_join(node_bands, hubs, ["band"], "inner")
    hub_assignments = checkpoint_with_metrics(
        candidate_hubs.groupBy("node").agg(expr("max(struct(sets, hub)).hub AS hub"))
    )
    with Workspace(sets.sparkSession) as workspace:
        members = workspace.stage(
            texts.select("node", "text").join(
                broadcast_if_small(hub_assignments), "node"
            )
        ).frame
        hub_texts = semi_join_keys(
            members.selectExpr("node AS hub", "text AS hub_text"), hubs, "hub"
        ).distinct()
        pairs = skew_aware_join(members, workspace.stage(hub_texts), ["hub"], "inner")
        schema = hub_assignments.frame.schema.simpleString()
        return checkpoint_with_metrics(
            pairs.mapInArrow(
                partial(_verify_hub_links, to_sets, are_linked), schema
            ).distinct()
        )


def with_stars(sets: DataFrame, spokes: MeasuredFrame) -> DataFrame:
    """Add each node's ``star`` id (null if it has none) and use it as the ``family`` where present."""
    stars = broadcast_if_small(spokes.part("node", "xxhash64(hub) AS star"))
    return sets.join(stars, "node", "left").withColumn(
        "family", coalesce("star", "family")
    )


def _verify_hub_links(
    to_sets: Callable, are_linked: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        hub_texts = batch["hub_text"].dictionary_encode()
        sets = to_sets(pa.concat_arrays([batch["text"], hub_texts.dictionary]))
        is_linked = are_linked(
            sets,
            np.arange(len(batch)),
            len(batch) + hub_texts.indices.to_numpy().astype(np.int64),
        )
        yield batch.select(["node", "hub"]).filter(pa.array(is_linked))
