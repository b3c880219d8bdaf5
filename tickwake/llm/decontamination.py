"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

The longer a document, the lower its Jaccard similarity to an item it contains, so no single
signature length suits all documents. They are therefore partitioned by size, and each partition's
upper bound sets its signature length (Zhu, Nargesian, Pu and Miller, "LSH Ensemble", 2016).
Signatures are bottom-k MinHashes: the k smallest hashes of a text's distinct shingles. A document
and an item with overlapping signatures form a candidate pair, which is verified on exact shingles.
Items shorter than one shingle are partitioned separately by word count, and each document gets an
additional signature for every such shorter shingle length in the benchmark.

Only built-in Spark functions are used; no Python runs on the executors.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwake.llm.columns import sanitize_text
from tickwake.operators.joins import (
    join_lookup,
    materialize_lookup,
    prefilter_by_keys,
    salted_join,
)
from tickwake.workspace import materialize

_WORD_CHARS = r"\p{L}\p{M}\p{N}"
# Scripts that are written without spaces: Thai and Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_CHARS = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\uFF66-\uFF9F"
    r"\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
)
# Listing a-z first lets most characters skip the remaining character class checks.
_WORD_PATTERN = f"[a-z[{_WORD_CHARS}&&[^{_UNSPACED_SCRIPT_CHARS}]]]+|[{_WORD_CHARS}]"
_PARTITIONS_PER_DOUBLING = 4
# A shingle shared by more items than this is boilerplate, such as part of a question template.
_BOILERPLATE_ITEM_THRESHOLD = 32
# A document is shingled once per batch of this many candidates.
_CANDIDATE_BATCH_SIZE = 64


@dataclass(frozen=True)
class ContainmentParams:
    """Parameters for the containment search.

    A document contains an item if it has at least ``threshold`` of the item's distinct shingles.
    ``miss_rate`` bounds the probability that the signatures of such a pair do not overlap; the
    actual rate is much lower for pairs above the threshold. Item signatures totalling at most
    ``broadcast_values`` hashes (about 50 bytes each) are broadcast; larger sets use a shuffle join.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-4
    broadcast_values: int = 2_000_000

    def needed(self, item_shingles: Column) -> Column:
        """Return the minimum number of shingles a document must share with an item."""
        return F.ceil(item_shingles * F.lit(Decimal(str(self.threshold)))).cast("int")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    params: ContainmentParams = ContainmentParams(),
) -> DataFrame:
    """Find the ``benchmark`` items (``item_id``, ``text``) contained in each document's full text.

    Returns ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and their exact ratio
    ``containment``. Words are lower-cased runs of letters and digits, so matching ignores
    punctuation, case and layout. In scripts without spaces, such as Chinese, each character is a
    word.

    An item shorter than one shingle matches any document containing all its words consecutively.
    Null texts and texts without words match nothing, and the result is empty if either input is.
    Null ids are preserved, and rows with the same id and text are deduplicated.
    """
    return _find_matches(documents, benchmark, params).drop("document")


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    params: ContainmentParams = ContainmentParams(),
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns.

    Each row is checked on its own text, even if other rows share its id. Uncontaminated duplicates
    are retained.
    """
    contaminated_keys = (
        _find_matches(documents, benchmark, params).select("document").distinct()
    )
    keyed_docs = documents.select(_document_key(), F.struct("*").alias("row"))
    return keyed_docs.join(
        materialize_lookup(contaminated_keys), "document", "left_anti"
    ).select("row.*")


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, params: ContainmentParams
) -> DataFrame:
    items = materialize(
        benchmark.select("item_id", F.array_join(_words(), " ").alias("wording"))
        .filter("wording != ''")
        .distinct()
        .withColumn("passage", F.xxhash64("wording"))
    )
    keyed_docs = documents.select(_document_key(), "doc_id", "text")
    signatures = materialize(_item_signatures(items, params))
    depths = dict(signatures.groupBy("run").max("depth").collect()) or {
        params.shingle_words: 0.0
    }
    candidates = _candidate_pairs(keyed_docs, signatures, depths, params)
    batches = materialize(_batch_candidates(materialize(candidates), items))
    candidate_docs = prefilter_by_keys(
        keyed_docs, batches.select("document")
    ).dropDuplicates(["document"])
    contained = F.inline(_contained_items(depths.keys(), params))
    matches = materialize(
        candidate_docs.join(batches, "document").select("document", "doc_id", contained)
    )
    item_matches = join_lookup(
        matches, items.drop("wording"), ["passage"], spread_by="document"
    )
    sizes = F.col("shared_shingles"), F.col("item_shingles")
    return item_matches.select(
        "document",
        "doc_id",
        "item_id",
        *sizes,
        (sizes[0] / sizes[1]).alias("containment"),
    )


def _batch_candidates(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Batch the candidate texts for each ``document`` into newline-delimited ``wordings``."""
    passages = items.select("passage", "wording").distinct()
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("passage"))
    return (
        join_lookup(candidates, passages, ["passage"], spread_by="document")
        .withColumn("batch", F.ceil(row_number / _CANDIDATE_BATCH_SIZE))
        .groupBy("document", "batch")
        .agg(F.array_join(F.collect_list("wording"), "\n").alias("wordings"))
        .drop("batch")
    )


def _contained_items(
    shingle_lengths: Collection[int], params: ContainmentParams
) -> Column:
    """Return exact shingle overlap counts for the items in ``wordings`` that ``text`` contains."""

    def build_shingles(words: Column, length: int = params.shingle_words) -> Column:
        return _shingles(words, length, lambda *ngram: F.concat_ws(" ", *ngram))

    def count_overlap(
        shared: Column, item_text: Column, item_shingles: Column
    ) -> Column:
        return F.struct(
            F.xxhash64(item_text).alias("passage"),
            F.size(F.array_intersect(shared, item_shingles)).alias("shared_shingles"),
            F.size(item_shingles).alias("item_shingles"),
        )

    def compare_items(items: Column) -> Column:
        return _bind_once(
            F.array_intersect(doc_shingles, F.flatten(items)),
            lambda shared: F.zip_with(
                item_texts, items, lambda text, item: count_overlap(shared, text, item)
            ),
        )

    item_texts = F.split("wordings", "\n")
    doc_shingles = _bind_once(
        _words(),
        lambda words: F.concat(*(build_shingles(words, n) for n in shingle_lengths)),
    )
    counts = _bind_once(
        F.transform(item_texts, lambda text: build_shingles(F.split(text, " "))),
        compare_items,
    )
    return F.filter(
        counts, lambda c: c["shared_shingles"] >= params.needed(c["item_shingles"])
    )


def _item_signatures(items: DataFrame, params: ContainmentParams) -> DataFrame:
    """Build item signatures, with one row per ``passage`` and ``minhash``.

    A signature has one more hash than the number of shingles a document may lack, so it always
    includes the smallest shared hash. Boilerplate shingles rank last, since they would pair every
    item with every document containing them. ``depth`` is the fraction of a document's smallest
    hashes to search to find that hash within ``params.miss_rate``. ``run`` is the shingle length.
    """
    words = F.split("wording", " ")
    hashes = (
        items.select("passage", "wording")
        .distinct()
        .select(
            "passage",
            F.least(F.size(words), F.lit(params.shingle_words)).alias("run"),
            F.explode(_shingles(words, params.shingle_words, F.xxhash64)).alias(
                "minhash"
            ),
        )
    )
    boilerplate = (
        hashes.groupBy("minhash")
        .count()
        .filter(F.col("count") > _BOILERPLATE_ITEM_THRESHOLD)
    )
    ranked_df = (
        join_lookup(hashes, boilerplate, ["minhash"], "left", spread_by="passage")
        .groupBy("passage", "run")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "minhash")))["minhash"].alias(
                "hashes"
            ),
            F.count("count").alias("stock"),
        )
    )
    min_shared = params.needed(F.size("hashes"))
    min_rare_shared = F.greatest(min_shared - F.col("stock"), F.lit(1))
    depth = F.when(
        min_rare_shared > 1, 1 - F.pow(params.miss_rate, 1 / min_rare_shared)
    ).otherwise(1.0)
    signature = F.explode(F.slice("hashes", 1, F.size("hashes") - min_shared + 1))
    return ranked_df.select(
        "passage",
        "run",
        min_shared.alias("needed"),
        depth.alias("depth"),
        signature.alias("minhash"),
    )


def _candidate_pairs(
    keyed_docs: DataFrame,
    signatures: DataFrame,
    depths: Mapping[int, float],
    params: ContainmentParams,
) -> DataFrame:
    """Return the ``document`` and ``passage`` pairs whose signatures overlap.

    ``depths`` maps each shingle length to the maximum search depth required by any item.
    """

    def get_signature_length(partition: Column, depth: Column | float) -> Column:
        return (F.floor(partition * depth) + 1).cast("int")

    def build_sketch(words: Column, shingle_length: int) -> Column:
        def take_bottom_k(hashes: Column) -> Column:
            partition = _size_partition(F.size(hashes))
            signature = F.slice(
                F.sort_array(hashes),
                1,
                get_signature_length(partition, depths[shingle_length]),
            )
            return F.struct(partition.alias("partition"), signature.alias("signature"))

        return _bind_once(_shingles(words, shingle_length, F.xxhash64), take_bottom_k)

    sketches = F.inline(
        _bind_once(
            _words(), lambda words: F.array(*(build_sketch(words, n) for n in depths))
        )
    )
    probes = keyed_docs.select("document", sketches).select(
        "document", "partition", F.posexplode("signature").alias("place", "minhash")
    )
    if signatures.count() <= params.broadcast_values:
        joined_df = probes.join(F.broadcast(signatures), "minhash")
    else:
        joined_df = salted_join(probes, signatures, ["minhash"], spread_by="document")
    # Limit each item to partitions large enough to contain it, and to its own search depth.
    in_search_range = (F.col("partition") >= F.col("needed")) & (
        F.col("place") < get_signature_length(F.col("partition"), F.col("depth"))
    )
    return joined_df.filter(in_search_range).select("document", "passage").distinct()


def _size_partition(size: Column) -> Column:
    """Return the upper bound that identifies the partition for a set of this size."""
    bucket = F.ceil(F.log2(F.greatest(size, F.lit(1))) * _PARTITIONS_PER_DOUBLING)
    return F.ceil(F.pow(2.0, bucket / _PARTITIONS_PER_DOUBLING))


def _document_key() -> Column:
    """Hash a row's id and text into a join key that distinguishes documents sharing an id."""
    id_prefix = F.concat(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(" ")
    )
    return F.unhex(F.md5(F.concat(id_prefix, sanitize_text()))).alias("document")


def _words() -> Column:
    return F.regexp_extract_all(F.lower(sanitize_text()), F.lit(_WORD_PATTERN), 0)


def _shingles(words: Column, length: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine``, which must skip nulls, to each word n-gram and deduplicate the results."""

    def build_ngrams(bound_words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(bound_words) - length, F.lit(0))
        )
        return F.transform(
            starts,
            lambda start: combine(
                *(F.get(bound_words, start + n) for n in range(length))
            ),
        )

    return F.array_distinct(_bind_once(words, build_ngrams))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``func`` references it within a lambda."""
    return F.transform(F.array(value), func)[0]
