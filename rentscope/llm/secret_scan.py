"""Finding secrets in every version of every file, scanning each content once.

Files are copied and committed over and over with the same content. Each version is therefore named
by the hash of its content (its blob). A ledger keeps which rules, at which version of the rule, have
scanned which blob, and what they found. A run scans only the pairs that the ledger lacks and then
joins the findings back to all files that hold the blob. So a new commit costs its new contents, and
a changed rule costs one rule's pass.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.token_ids import bound_batches, slices
from rentscope.storage import TableStore


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if its group ``part`` has at least ``least`` characters.

    Raise ``version`` with every change, so that known contents are scanned again for this rule."""

    kind: str
    pattern: str
    part: int = 0
    least: int = 1
    any_case: bool = False
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}-{self.version}"


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         part=2, least=6, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private-key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web-token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("host-token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat-token", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
)

_SPAN = "struct<kind: string, version: int, start: int, end: int>"


def _first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows whose blob this task has not seen before."""
    seen: set[bytes] = set()
    for batch in batches:
        new = []
        for blob in batch.column("blob").to_pylist():
            new.append(blob not in seen)
            seen.add(blob)
        yield batch.filter(pa.array(new, pa.bool_()))


def find_spans(texts: pa.Array, rules: tuple[Rule, ...], wanted: np.ndarray) -> list[list[dict]]:
    """Per text the places that each rule finds, in code points; bit i of ``wanted`` stands for rule i."""
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    for i, rule in enumerate(rules):
        # A linear search tells which texts have a match at all. Few do.
        hit = pc.match_substring_regex(texts, rule.pattern, ignore_case=rule.any_case).to_numpy(zero_copy_only=False)
        search = re.compile(rule.pattern, re.ASCII | (re.IGNORECASE if rule.any_case else 0))
        for k in np.flatnonzero(hit & ((wanted >> i) & 1 == 1)).tolist():
            found[k] += [{"kind": rule.kind, "version": rule.version, "start": m.start(), "end": m.end()}
                         for m in search.finditer(texts[k].as_py()) if len(m[rule.part]) >= rule.least]
    return found


def _scanner(rules: tuple[Rule, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    keys = [rule.key for rule in rules]
    span = pa.struct([("kind", pa.string()), ("version", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _first_copies(slices(batches)):
            wanted = batch.column("wanted").to_numpy()
            yield pa.RecordBatch.from_arrays([
                batch.column("blob"),
                pa.array([[k for i, k in enumerate(keys) if w >> i & 1] for w in wanted.tolist()], pa.list_(pa.string())),
                pa.array(find_spans(batch.column("text"), rules, wanted), pa.list_(span))], ["blob", "rules", "spans"])

    return scan


class SecretLedger:
    """What has been scanned so far, kept as table ``scans`` of ``store``."""

    def __init__(self, store: TableStore, rules: tuple[Rule, ...] = RULES):
        self.store = store
        self.rules = rules

    def _unseen(self, blobs: DataFrame) -> DataFrame:
        """``blobs`` with ``wanted``: which rules have yet to scan each; those without any are left out."""
        every = (1 << len(self.rules)) - 1
        if not self.store.exists("scans"):
            return blobs.withColumn("wanted", F.lit(every).cast("long"))
        done = F.col("_done")
        bits = [F.when(F.array_contains(done, rule.key), 0).otherwise(1 << i) for i, rule in enumerate(self.rules)]
        known = self.store.read("scans").groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("_done"))
        missing = F.when(done.isNull(), every).otherwise(sum(bits[1:], bits[0])).cast("long")
        return blobs.join(known, "blob", "left").withColumn("wanted", missing).drop("_done").filter("wanted != 0")

    def scan(self, files: DataFrame, text: str = "text") -> DataFrame:
        """``files`` without column ``text``, and with ``blob`` and ``spans`` (kind, start, end; by start).

        Only contents that a rule of this ledger has not seen are scanned, each once, and recorded
        before the result is read. Starts and ends count code points. A null text is an empty one.
        Repeated rows come back as often as they occur, and columns called blob or spans are replaced.
        A run that stops before it has recorded its scans leaves the ledger as it was."""
        files = files.drop("blob", "spans")
        named = files.withColumn(text, F.coalesce(text, F.lit(""))).withColumn(
            "blob", F.unhex(F.sha2(F.col(text).cast("binary"), 256)))
        blobs = bound_batches(named).select("blob", F.col(text).alias("text"))
        # Copies within a task go before the shuffle, so a content that many files share stays small.
        unseen = self._unseen(blobs.mapInArrow(_first_copies, "blob binary, text string")).repartition("blob")
        self.store.append(unseen.mapInArrow(_scanner(self.rules), f"blob binary, rules array<string>, spans array<{_SPAN}>"), "scans")
        return self._joined(named.drop(text))

    def _joined(self, files: DataFrame) -> DataFrame:
        order = F.array(*[F.lit(rule.key) for rule in self.rules])
        place = F.array_position(order, F.concat_ws("-", "s.kind", "s.version"))
        found = (self.store.read("scans").filter(F.size("spans") > 0).select("blob", F.explode("spans").alias("s"))
                 .filter(place > 0).groupBy("blob")
                 .agg(F.array_sort(F.collect_list(F.struct("s.start", place.alias("place"), "s.end", "s.kind"))).alias("_found")))
        spans = F.transform("_found", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
        return files.join(found, "blob", "left").withColumn("spans", F.coalesce(spans, F.array())).drop("_found")
