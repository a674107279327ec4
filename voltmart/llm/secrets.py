"""Secret scans that link the parts of a credential.

Some secrets are plain by themselves: a value assigned to a telling name, an
access key id, a long hexadecimal string. Others are not: an account name, a
random-looking string and an address are each common, and only together do they
open something. These weak parts are found as intervals and joined with each
other within a scope, a stretch of text between blank lines; a part is reported
only where its scope holds both complements. An access key id needs no address:
a random-looking string in its scope is reported as its secret key.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from voltmart.llm.texts import id_and_text, read_table, slabs

_ASSIGNED = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Order of kinds among spans that start together.
KINDS = ("assign", "access", "hex", "identifier", "weak_secret", "endpoint")

_IDENTIFIER = re.compile(r"""(?ai:\b(?:user(?:name)?|login|account|client)_?(?:id)?)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]{3,})""")
_ENDPOINT = re.compile(r"\b(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|ftp|ssh)://[^\s\"'<>]{4,}")
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])")
_SCOPE_END = re.compile(r"\n[ \t\r]*\n")

Span = tuple[int, int, int]  # start, number of the kind, end


def plain_secrets(text: str) -> list[Span]:
    """Secrets that need no company, by start."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGNED.finditer(text) if m.end(1) - m.start(1) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _random_looking(value: str) -> bool:
    """Whether upper case, lower case and digits all occur and few characters repeat."""
    kinds = any(c.isupper() for c in value) + any(c.islower() for c in value) + any(c.isdigit() for c in value)
    return kinds == 3 and len(set(value)) >= min(14, len(value) * 0.6)


def _outside(spans: list[Span]) -> Callable[[int, int], bool]:
    """A test for stretches of text that touch none of the spans, which may overlap each other."""
    starts, ends = [], []
    for start, _, end in sorted(spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)

    def free(start: int, end: int) -> bool:
        after = bisect_right(ends, start)
        return after == len(ends) or starts[after] >= end

    return free


def linked_parts(text: str, known: list[Span]) -> list[Span]:
    """Weak identifiers, secrets and endpoints that have both complements in their scope, and secrets beside an access id.

    Plain secrets and access ids in ``known`` serve as complements and are not
    reported again, nor is anything inside them, an endpoint or an identifier.
    """
    endpoints = [(m.start(), 5, m.end()) for m in _ENDPOINT.finditer(text)]
    access = [s for s in known if s[1] == 1]
    if not endpoints and not access:
        return []
    free = _outside(known + endpoints)
    identifiers = [(m.start(), 3, m.end()) for m in _IDENTIFIER.finditer(text) if free(m.start(), m.end())]
    free = _outside(known + endpoints + identifiers)
    secrets = [(m.start(), 4, m.end()) for m in _RANDOM.finditer(text) if _random_looking(m[0]) and free(m.start(), m.end())]
    groups = [
        sorted(identifiers + access),
        sorted(secrets + [s for s in known if s[1] != 1]),
        endpoints,
    ]
    breaks = [m.end() for m in _SCOPE_END.finditer(text)]

    def scopes(parts: list[Span]) -> set[int]:
        return {bisect_right(breaks, s[0]) for s in parts}

    whole = set.intersection(*map(scopes, groups))
    keyed = whole | scopes(access)
    return [s for group in groups for s in group if s[1] > 2 and bisect_right(breaks, s[0]) in (keyed if s[1] == 4 else whole)]


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan(docs: DataFrame) -> DataFrame:
    """Secrets in every whole text: doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    ``spans`` lists kind:start:end of all findings by start, in code points, end
    exclusive; ``base_sha256`` digests the same list of plain secrets alone. A
    null text counts as empty and has none. Each row of ``docs`` gives one row;
    other columns are left out.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
        for slab in slabs(batches):
            plain = [plain_secrets(t) for t in slab.column(1).to_pylist()]
            every = [sorted(p + linked_parts(t, p)) for p, t in zip(plain, slab.column(1).to_pylist())]
            counts = [pa.array([sum(s[1] == kind for s in p) for p in plain], pa.int64()) for kind in range(3)]
            digests = [hashlib.sha256(_written(p).encode()).hexdigest() for p in plain]
            columns = [slab.column(0), *counts, pa.array(digests, pa.string()), pa.array([_written(s) for s in every], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scan(read_table(spark, data_dir, "documents"))
