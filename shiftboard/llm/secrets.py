"""Secret scan: all rules compiled into one deterministic automaton that reads each byte once."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as ops, _parser as regex

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

_SPANS = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    The pattern is a regular expression of ASCII literals, classes, groups,
    alternatives and repeats that ends in a repeated class or a literal.  A
    match counts if its captured group, or all of it if there is none, has at
    least ``least`` characters; shorter ones are still consumed.
    """

    kind: str
    pattern: str
    least: int = 1


#: Key-value assignments, access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}", 32),
)
#: Tokens of a code host, and the header lines of private keys.
MORE_RULES = (
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("private_key", r"-----BEGIN (?:RSA |EC |OPENSSH )?PRIVATE KEY-----"),
)


class _Nfa:
    """States with byte transitions and free moves, built from a parsed pattern, forwards or from its end."""

    def __init__(self, pattern: str, backwards: bool = False):
        self.moves: list[tuple[frozenset[int], int] | None] = []
        self.free: list[list[int]] = []
        self.backwards = backwards
        self.start = self._state()
        self.end = self._sequence(regex.parse(pattern), self.start, False)

    def _state(self) -> int:
        self.moves.append(None)
        self.free.append([])
        return len(self.moves) - 1

    def _sequence(self, parts, at: int, any_case: bool) -> int:
        for op, value in (reversed(list(parts)) if self.backwards else parts):
            at = self._part(op, value, at, any_case)
        return at

    def _part(self, op, value, at: int, any_case: bool) -> int:
        if op in (ops.LITERAL, ops.IN):
            accepted = set()
            for kind, x in [(op, value)] if op is ops.LITERAL else value:
                accepted.update([x] if kind is ops.LITERAL else range(x[0], x[1] + 1))
            if any_case:
                accepted |= {ord(f(chr(x))) for x in accepted for f in (str.lower, str.upper)}
            to = self._state()
            self.moves[at] = (frozenset(accepted), to)
            return to
        if op is ops.SUBPATTERN:
            return self._sequence(value[3], at, any_case or bool(value[1] & 2))
        to = self._state()
        if op is ops.BRANCH:
            for branch in value[1]:
                self.free[at].append(begin := self._state())
                self.free[self._sequence(branch, begin, any_case)].append(to)
            return to
        if op is not ops.MAX_REPEAT:
            raise ValueError(f"patterns may not hold {op}")
        least, most, part = value
        for _ in range(least):
            at = self._fresh(at)
            at = self._sequence(part, at, any_case)
        if most is ops.MAXREPEAT:
            self.free[at].append(loop := self._state())
            self.free[loop].append(to)
            self.free[self._sequence(part, self._fresh(loop), any_case)].append(loop)
            return to
        for _ in range(most - least):
            self.free[at].append(to)
            at = self._sequence(part, self._fresh(at), any_case)
        self.free[at].append(to)
        return to

    def _fresh(self, at: int) -> int:
        self.free[at].append(state := self._state())
        return state

    @functools.lru_cache(None)
    def closed(self, state: int) -> tuple[int, ...]:
        """States reached freely that read a byte or end the pattern."""
        seen, open_ = {state}, [state]
        while open_:
            for x in self.free[open_.pop()]:
                if x not in seen:
                    seen.add(x)
                    open_.append(x)
        return tuple(sorted(x for x in seen if self.moves[x] or x == self.end))


def _step(nfa: _Nfa, threads: tuple[int, ...], byte: int, search: bool) -> tuple[int, ...]:
    """States after one more byte, those of earlier match starts first; once a match ends here, later starts are dropped."""
    after: dict[int, None] = {}
    for x in threads:
        if (move := nfa.moves[x]) and byte in move[0]:
            after.update(dict.fromkeys(nfa.closed(move[1])))
            if search and nfa.end in after:
                return tuple(after)
    if search:
        after.update(dict.fromkeys(nfa.closed(nfa.start)))
    return tuple(after)


class Automaton:
    """Transition table of the minimal automaton for one or more patterns.

    ``table[state + byte]`` is the next state, with states as multiples of 256.
    States from ``accepting`` on end a match of the patterns in ``ends[state]``.
    State ``dead``, if any, has no way out.
    """

    def __init__(self, patterns: list[str], backwards: bool = False):
        nfas = [_Nfa(x, backwards) for x in patterns]
        classes: dict[tuple, list[int]] = {}
        sets = [move[0] for nfa in nfas for move in nfa.moves if move]
        for byte in range(256):
            classes.setdefault(tuple(byte in x for x in sets), []).append(byte)
        groups = list(classes.values())
        states = {tuple(nfa.closed(nfa.start) for nfa in nfas): 0}
        rows, step = [], functools.lru_cache(None)(lambda k, threads, byte: _step(nfas[k], threads, byte, not backwards))
        for state in (queue := list(states)):
            rows.append([])
            for group in groups:
                to = tuple(step(k, threads, group[0]) for k, threads in enumerate(state))
                if to not in states:
                    states[to] = len(states)
                    queue.append(to)
                rows[-1].append(states[to])
        ends = [tuple(k for k, nfa in enumerate(nfas) if nfa.end in state[k]) for state in states]
        moves = np.array(rows)
        # States are equal until their ends or the classes of their next states differ.
        label = np.unique(np.array([sum(1 << k for k in x) for x in ends]), return_inverse=True)[1]
        while True:
            finer = np.unique(np.column_stack([label, label[moves]]), axis=0, return_inverse=True)[1].ravel()
            if finer.max() == label.max():
                break
            label = finer
        one = {int(x): i for i, x in reversed(list(enumerate(label)))}  # a state of each class
        order = sorted(one, key=lambda x: (bool(ends[one[x]]), one[x] != 0, x))
        number = {x: i * 256 for i, x in enumerate(order)}
        self.start = number[int(label[0])]
        self.accepting = 256 * sum(not ends[one[x]] for x in order)
        self.ends = {number[x]: ends[one[x]] for x in order if ends[one[x]]}
        self.dead = next((number[int(label[i])] for i, state in enumerate(states) if not any(state)), -1)
        table = np.zeros((len(order), 256), np.int64)
        for x in order:
            for group, to in zip(groups, moves[one[x]]):
                table[number[x] // 256, group] = number[int(label[to])]
        self.table = table.ravel().tolist()


class Scanner:
    """Finds the leftmost, non-overlapping matches of every rule in one pass over a text."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.exact = [re.compile(x.pattern.encode()) for x in rules]
        self.forward = Automaton([x.pattern for x in rules])
        self.back = [Automaton([x.pattern], backwards=True) for x in rules]

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, end, rule) of all secrets as byte positions, in order of start and rule."""
        table, accepting, ends, state = self.forward.table, self.forward.accepting, self.forward.ends, self.forward.start
        stops: list[list[int]] = [[] for _ in self.rules]
        for i, byte in enumerate(data, 1):
            state = table[state + byte]
            if state >= accepting:
                for k in ends[state]:
                    own = stops[k]
                    if own and own[-1] == i - 1:  # the match goes on
                        own[-1] = i
                    else:
                        own.append(i)
        found = []
        for k, own in enumerate(stops):
            free = 0
            for stop in own:
                start = self._start(data, free, stop, k)
                match = self.exact[k].fullmatch(data, start, stop)
                if len(match[match.lastindex or 0]) >= self.rules[k].least:
                    found.append((start, stop, k))
                free = stop
        return sorted(found)

    def _start(self, data: bytes, free: int, stop: int, k: int) -> int:
        """Where the earliest match that ends at ``stop`` begins, read backwards."""
        back, start = self.back[k], stop
        state = back.start
        for i in range(stop - 1, free - 1, -1):
            state = back.table[state + data[i]]
            if state >= back.accepting:
                start = i
            elif state == back.dead:
                break
        return start


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Add ``secrets``: kind, start and end (code points, end exclusive) of every secret in the whole text.

    ``docs`` needs a text column; all columns stay, but one already called
    ``secrets`` is replaced.  Null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Scanner(rules))

    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = shared.value
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for column in texts:
            rows = []
            for text in column:
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                spans, at, chars = [], 0, 0
                for start, end, k in scanner.scan(data):
                    chars, at = chars + len(data[at:start].decode()), start
                    spans.append({"kind": rules[k].kind, "start": chars, "end": chars + end - start})
                rows.append(spans)
            yield pa.array(rows, kind)

    return docs.withColumn("secrets", F.arrow_udf(scan, _SPANS)("text"))


def mask_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret in ``text`` by a mark; overlapping ones together.  Other columns and null texts stay."""
    own = "_" + "".join(docs.columns)  # a column already called secrets keeps its values under this name
    found = find_secrets(docs.withColumnRenamed("secrets", own))
    # Secrets are in order of start: keep what lies between the end reached so far and the next start.
    cut = F.aggregate("secrets", F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at")), lambda done, x: F.struct(
        F.when(x.start >= done["at"], F.concat(done["text"], F.substring("text", (done["at"] + 1).cast("int"), (x.start - done["at"]).cast("int")), F.lit(mark))).otherwise(done["text"]).alias("text"),
        F.greatest(done["at"], x.end).alias("at")), lambda done: F.concat(done["text"], F.substring("text", (done["at"] + 1).cast("int"), F.length("text"))))
    return found.withColumn("text", F.when(F.size("secrets") > 0, cut).otherwise(F.col("text"))).select(
        *[F.col(own).alias(x) if x == "secrets" else x for x in docs.columns])


def secret_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, counted by kind and listed."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    base = [x.kind for x in BASE_RULES]
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start.cast("string"), x.end.cast("string"))))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, base),
        F.sha2(listed(F.filter("secrets", lambda x: x.kind.isin(base))), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
