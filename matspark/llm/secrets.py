"""Finding and masking secrets in texts.

The rules are compiled into one automaton, which reads each text once, byte by
byte. Only texts in which it meets the end of a match, or that have a run as long
as a key's lines, are looked at again, to tell where each rule's matches begin
and end.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matspark.llm.automaton import compile_patterns, linked_rows
from matspark.session import ship_package


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches are leftmost, as long as possible, and do not
    overlap others of the kind. One is dropped if it has fewer than
    ``min_length`` characters behind its ``head``, or if it fails ``check``. Texts are first read for
    ``sign``, a shorter pattern that every match begins with or holds in its first
    run; without one, for the pattern itself. Rules with ``long_run`` match only
    where LONG_RUN does, and stay out of the joint automaton, which they would
    make a hundred times larger."""

    kind: str
    pattern: str
    min_length: int = 1
    head: str = ""
    ignore_case: bool = False
    sign: str = ""
    long_run: bool = False
    check: Callable[[bytes], bool] | None = None


def mixes_letters_and_digits(found: bytes) -> bool:
    """True of random base64 of two lines, not of sequences or runs of one letter."""
    return all(re.search(kind, found) for kind in (b"[A-Z]", b"[a-z]", b"[0-9]"))


def mostly_long_runs(found: bytes) -> bool:
    """True of a key between its marker lines, not of prose that names both lines."""
    body = re.sub(rb"-----[^-]*-----", b" ", found)
    runs = re.findall(rb"[A-Za-z0-9+/=]+", body)
    return 2 * sum(len(r) for r in runs if len(r) >= 16) >= sum(map(len, runs))


_NAMED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""

_BASE64 = "[A-Za-z0-9+/]"
LONG_RUN = re.compile(f"{_BASE64}{{32}}".encode())
#: Between the lines of a key: white space, also as written in JSON and code, and quotes.
_BREAK = r"""([\x20\t\r\n"',>]|\\[nr])"""
_KEY_LINES = f"({_BREAK}+{_BASE64}{{16,}})*({_BREAK}*{_BASE64}*==?)?"
_KEY_MARK = "[A-Z0-9\x20]*PRIVATE KEY( BLOCK)?-----"
#: From the first to the last marker line. Without the last one, as far as lines look like a key.
_MARKED_KEY = (
    f"-----BEGIN {_KEY_MARK}"
    f"(([^-]|-{{1,4}}[^-])*-----END {_KEY_MARK}|({_BREAK}+(Proc-Type|DEK-Info|Version|Comment):[^\n\\\\]*)*{_KEY_LINES})"
)
#: How private keys begin in base64: PKCS#1 and #8, elliptic curves, encrypted PKCS#8, OpenSSH.
_KEY_START = (
    f"(MII{_BASE64}{{2}}[AQgw]IBA[AD]|MI[GH]{_BASE64}AgE[AB]|M[A-H]{_BASE64}CAQ(EE|Aw)|MII{_BASE64}{{5}}BgkqhkiG9w0BBQ|b3BlbnNzaC1rZXktdjE)"
)

RULES = (
    Rule("assign", _NAMED + r"[A-Za-z0-9+/_.=-]+", 6, _NAMED, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 15),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]+", 24),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("private_key", _MARKED_KEY, sign=f"-----BEGIN {_KEY_MARK}", check=mostly_long_runs),
    # keys whose marker lines are gone: by their start, or by two full lines
    Rule("key_start", f"{_KEY_START}{_BASE64}{{16,}}{_KEY_LINES}", 40, sign=_KEY_START, long_run=True),
    Rule(
        "key_block", f"{_BASE64}{{60,}}{_BREAK}+{_BASE64}{{60,}}{_KEY_LINES}",
        sign=f"{_BASE64}{{60}}{_BREAK}+{_BASE64}{{60}}", long_run=True, check=mixes_letters_and_digits,
    ),
)

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


class Scanner:
    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        everything = compile_patterns([(r.sign or r.pattern, r.ignore_case) for r in rules if not r.long_run], anywhere=True, once=True)
        rows = linked_rows(everything.table)
        self.first = rows[0]
        self.found = {id(rows[i]) for i in np.flatnonzero(everything.accepts)}
        self.long_runs = any(r.long_run for r in rules)
        self.single = []
        for r in rules:
            loose = compile_patterns([(r.sign or r.pattern, r.ignore_case)], anywhere=True)
            head = self._anchored(r.head, r.ignore_case) if r.head else None
            self.single.append((r, loose.table.tolist(), loose.accepts != 0, self._anchored(r.pattern, r.ignore_case), head))

    @staticmethod
    def _anchored(pattern: str, fold: bool) -> tuple[list, list, int]:
        a = compile_patterns([(pattern, fold)], anywhere=False)
        dead = [i for i in range(len(a.table)) if not a.accepts[i] and (a.table[i] == i).all()]
        return a.table.tolist(), (a.accepts != 0).tolist(), dead[0] if dead else -1

    @staticmethod
    def _longest(anchored: tuple[list, list, int], data: bytes, start: int) -> int:
        """The end of the longest match from ``start``, or ``start``."""
        table, accepts, dead = anchored
        state, end = 0, start
        for i in range(start, len(data)):
            state = table[state][data[i]]
            if state == dead:
                break
            if accepts[state]:
                end = i + 1
        return end

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """(kind, start, end) of all matches in code points, by start, then rule."""
        data = text.encode()
        row = self.first
        for b in data:
            row = row[b]
        if id(row) not in self.found and not (self.long_runs and LONG_RUN.search(data)):
            return []
        found = sorted((s, k, e) for k in range(len(self.rules)) for s, e in self._matches(k, data))
        if len(data) != len(text):
            at = np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
            # code points before byte x
            before = lambda x: int(at[x - 1]) if x else 0
            found = [(before(s), k, before(e)) for s, k, e in found]
        return [(self.rules[k].kind, s, e) for s, k, e in found]

    def _matches(self, k: int, data: bytes) -> Iterator[tuple[int, int]]:
        """(start, end) of rule ``k``'s matches in bytes."""
        rule, steps, accepts, anchored, head = self.single[k]
        states = np.fromiter(accumulate(data, lambda s, b: steps[s][b], initial=0), np.int32, len(data) + 1)
        ends = np.flatnonzero(accepts[states])
        if not len(ends):
            return
        # in state 0 no match is under way, so each stretch between two stands alone
        quiet = np.r_[np.flatnonzero(states == 0), len(data)]
        at = 0
        for part in np.unique(np.searchsorted(quiet, ends)):
            # a match can reach beyond the stretch that holds its sign
            at, high = max(at, int(quiet[part - 1])), int(quiet[part])
            while at < high:
                end = self._longest(anchored, data, at)
                if end == at:
                    at += 1
                    continue
                long = end - (self._longest(head, data, at) if head else at) >= rule.min_length
                if long and (rule.check is None or rule.check(data[at:end])):
                    yield at, end
                at = end


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...] = RULES) -> Scanner:
    return Scanner(rules)


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each stretch of secrets replaced by the first one's kind."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """An array of (kind, start, end) for each text, in code points, end exclusive."""

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def find(texts: pa.Array) -> pa.Array:
        scan = scanner(rules)
        found = [[dict(zip(("kind", "start", "end"), s)) for s in scan.spans(t.as_py() or "")] for t in texts]
        return pa.array(found, pa.list_(SPAN))

    return find.asNondeterministic()(text)


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the array column ``into`` with all secrets of each text.

    A missing or empty text has none. Repeated rows get equal arrays, and an
    existing column ``into`` is replaced.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn(into, secret_spans(docs[f"`{text}`"], rules))


def mask_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Replace every secret in ``text`` by its kind in angle brackets.

    Missing texts stay missing; other columns and all rows are kept.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        scan = scanner(rules)
        return pa.array([t and masked(t, scan.spans(t)) for t in texts.to_pylist()], pa.string())

    return docs.withColumn(text, mask(docs[f"`{text}`"]))
