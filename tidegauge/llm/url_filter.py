"""Host and path allowlists and blocklists, indexed as a sorted array of 64-bit digests.

The index is a single Arrow file. Each executor fetches it once and its workers memory-map it, so they share one copy
and load only the memory pages that their lookups touch. The file also stores the full keys to resolve hash collisions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    xxhash64,
)

from tidegauge.llm.batches import as_bytes, find_run_starts
from tidegauge.llm.columns import arrow_batch_udf, sanitize_text, with_struct_fields
from tidegauge.llm.runtime import prepare_workers, checkpoint_and_release_shuffles
from tidegauge.session import new_scratch_path
from tidegauge.sources.folders import Location

ALLOW, BLOCK = "allow", "block"
# Enough for about five million hosts.
MAX_INDEX_BYTES = 256 << 20
# Spark's xxhash64 seed. Lookup keys must be hashed with the same seed.
_SEED = 42
_URL_PATTERN = "://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z. Empty if no ``://``."""
    return _ascii_lower(regexp_extract(sanitize_text(url), _URL_PATTERN, 1))


def normalize_host(host: Column | str) -> Column:
    """Strip any user info, port and trailing dot from a host."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if no ``://``."""
    return regexp_extract(sanitize_text(url), _URL_PATTERN, 2)


@dataclass(frozen=True)
class RuleIndex:
    """A handle to a rule index that has been distributed to the executors.

    Attributes:
        file_name: Name of the index file in ``SparkFiles``.
        longest_host: Maximum host length across all rules.
    """

    file_name: str
    longest_host: int


def build_rule_index(rules: DataFrame, max_bytes: int = MAX_INDEX_BYTES) -> RuleIndex:
    """Index a table of rules (``host``, ``path``, ``verdict``). Raises ``ValueError`` if it exceeds ``max_bytes``.

    A null path is treated as empty and so matches every path. Rules are deduplicated, and ``block`` takes precedence on
    conflict. Rules are dropped if they cannot match any URL, have no host, or have a verdict other than ``allow`` or
    ``block``.
    """
    spark = rules.sparkSession
    rules = rules.select(
        _ascii_lower(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    ).where(
        col("host").rlike(r"\A[^/]+\z")
        & col("path").rlike(r"\A(/|\z)")
        & col("verdict").isin(ALLOW, BLOCK)
    )
    # One entry per host lists the path prefix lengths to probe.
    host_entries = rules.groupBy(col("host").alias("key")).agg(
        collect_set(F.length("path")).alias("path_lengths")
    )
    rule_entries = rules.groupBy(concat("host", "path").alias("key")).agg(
        F.max("verdict").alias("verdict")
    )
    entries = checkpoint_and_release_shuffles(
        host_entries.join(rule_entries, "key", "full").withColumn(
            "digest", xxhash64("key")
        )
    )
    estimated_bytes, max_host_length = entries.selectExpr(
        "coalesce(sum(28 + octet_length(key) + 4 * coalesce(array_size(path_lengths), 0)), 0)",
        "coalesce(max(length(key)) FILTER (WHERE path_lengths IS NOT NULL), 0)",
    ).first()
    if estimated_bytes > max_bytes:
        raise ValueError(
            f"the rules need about {estimated_bytes} bytes, which is more than max_bytes={max_bytes}"
        )
    table = entries.orderBy("digest").toArrow()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_batch(
            pa.record_batch(
                [column.combine_chunks() for column in table.columns],
                schema=table.schema,
            )
        )
    index_file = Location(spark, f"{new_scratch_path(spark, 'url-rules')}.arrow")
    index_file.write_bytes(sink.getvalue().to_pybytes())
    spark.sparkContext.addFile(index_file.uri)
    return RuleIndex(index_file.path.rpartition("/")[2], max_host_length)


def apply_url_rules(
    pages: DataFrame,
    index: RuleIndex,
    url_col: str = "url",
    default: str = ALLOW,
    bare_hosts: bool = False,
) -> DataFrame:
    """Add ``host``, ``path``, the best-matching ``rule`` and its ``verdict`` to each row, without a shuffle.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest match wins, with
    ties broken by the longer host. If no rule matches, as for a null or empty URL, ``rule`` is null and the verdict is
    ``default``. URLs may have any length. All rows are preserved, including duplicates, and existing columns with the
    output names are replaced. Empty input gives empty output.

    Args:
        bare_hosts: Apply ``normalize_host`` before matching, so that adding a port or user info cannot bypass a rule.
    """
    prepare_workers(pages.sparkSession)

    @arrow_batch_udf(pa.struct({"rule": pa.string(), "verdict": pa.string()}))
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        with pa.memory_map(SparkFiles.get(index.file_name)) as index_file:
            entries = pa.ipc.open_file(index_file).get_batch(0)
            rule_indices = _choose_rules(
                entries, hosts.to_pylist(), paths.to_pylist(), index.longest_host
            )
            rules = entries.select(["key", "verdict"]).take(
                pa.array(rule_indices, mask=rule_indices < 0)
            )
        return pa.StructArray.from_arrays(
            [rules["key"], rules["verdict"].fill_null(default)], ["rule", "verdict"]
        )

    host = normalize_host(url_host(url_col)) if bare_hosts else url_host(url_col)
    parsed_df = pages.withColumns({"host": host, "path": url_path(url_col)})
    return with_struct_fields(parsed_df, match_rules("host", "path"))


def find_keys(
    entries: pa.RecordBatch, keys: pa.Array, digests: np.ndarray
) -> np.ndarray:
    """Return each key's row index in the digest-sorted ``entries``, or -1. Full keys resolve hash collisions."""
    entry_digests = entries["digest"].to_numpy()
    row_indices = np.full(len(keys), -1)
    pending = np.arange(len(keys))
    positions = np.searchsorted(entry_digests, digests)
    while len(entry_digests) and len(pending):
        digest_matches = (positions < len(entry_digests)) & (
            entry_digests.take(positions, mode="clip") == digests[pending]
        )
        pending = pending[digest_matches]
        positions = positions[digest_matches]
        key_matches = pc.equal(
            entries["key"].take(positions), keys.take(pending)
        ).to_numpy(zero_copy_only=False)
        row_indices[pending[key_matches]] = positions[key_matches]
        pending = pending[~key_matches]
        positions = positions[~key_matches] + 1
    return row_indices


def _probe(
    entries: pa.RecordBatch, probes: list[tuple[int, str]], column: str
) -> tuple[np.ndarray, np.ndarray]:
    """Look up (page index, key) pairs and return the page and entry indices of matches with a non-null ``column``."""
    page_indices = np.array([page_index for page_index, _ in probes], np.int64)
    keys = pa.array([key for _, key in probes], pa.string())
    digests = np.fromiter(
        map(partial(xxhash.xxh64_intdigest, seed=_SEED), as_bytes(keys)), np.uint64
    ).view(np.int64)
    row_indices = find_keys(entries, keys, digests)
    found = (
        entries[column]
        .take(pa.array(row_indices, mask=row_indices < 0))
        .is_valid()
        .to_numpy(zero_copy_only=False)
    )
    return page_indices[found], row_indices[found]


def _choose_rules(
    entries: pa.RecordBatch, hosts: list[str], paths: list[str], max_host_length: int
) -> np.ndarray:
    domain_probes = []
    for page_index, host in enumerate(hosts):
        labels = f".{host}"[-max_host_length - 1 :].split(".")
        domain_probes.extend(
            (page_index, ".".join(labels[start:])) for start in range(1, len(labels))
        )
    page_indices, row_indices = _probe(entries, domain_probes, "path_lengths")
    domain_matches = zip(
        page_indices,
        entries["key"].take(row_indices).to_pylist(),
        entries["path_lengths"].take(row_indices).to_pylist(),
    )
    prefix_probes = [
        (page_index, domain + paths[page_index][:length])
        for page_index, domain, lengths in domain_matches
        for length in lengths
    ]
    page_indices, row_indices = _probe(entries, prefix_probes, "verdict")
    # Ties go to the longer host: the sort is stable, and each page's longer hosts were probed first.
    order = np.lexsort(
        (-pc.utf8_length(entries["key"].take(row_indices)).to_numpy(), page_indices)
    )
    best_matches = order[find_run_starts(page_indices[order])]
    rule_indices = np.full(len(hosts), -1)
    rule_indices[page_indices[best_matches]] = row_indices[best_matches]
    return rule_indices
