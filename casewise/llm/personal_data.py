"""Finding personal data in texts, by form and by context.

E-mail addresses, IP addresses, card numbers and phone numbers are first found
by their form. They are the seeds of a bootstrap: the words before a seed are a
pattern, and other identifiers after the same words are its further instances.
All identifiers of the corpus and the patterns they occur with make a graph.
A pattern is as sure for a kind as its instances are on average, and an
identifier without a known form is as sure as its best pattern; a few rounds
carry the scores through the graph. Patterns that are sure and well supported
then find identifiers in all texts that their form alone does not give away.
The patterns are a table. Those with the most instances are known to every task;
if there are more, what stands after other words is joined to the table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.llm import words as W
from casewise.llm.groups import with_group_values
from casewise.llm.packing import columns_of, packed
from casewise.session import reliable_checkpoint

KINDS = ["email", "ip", "card", "phone"]
ROUNDS = 3
#: A pattern needs this confidence and this many different instances.
MIN_CONFIDENCE = 0.8
MIN_INSTANCES = 5
#: So many patterns at most are known to every task.
SHARED_PATTERNS = 20_000

_LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What may be an identifier: a run with a digit, free of space, quotes, brackets and key signs,
#: or digits in brackets; and the digit groups that follow after spaces, hyphens and brackets.
_GROUP = r"[0-9]+(?:[x./-]+[0-9]+)*"
_IDENTIFIER = re.compile(
    r"(?<![^\s\"'=:<>\[\](){},;])"
    r"(?:\+?\(\+?[0-9]+\)|[^\s\"'=:<>\[\](){},;0-9]*+[0-9][^\s\"'=:<>\[\](){},;]*+)"
    rf"(?:(?<=[0-9)/-])(?:[ -]*\({_GROUP}\)|[ -]+{_GROUP}(?!\w))|(?<=\)){_GROUP}(?!\w))*")
#: What may be an e-mail name, digits or not: words joined by a sign that such names use.
_NAME_SIGN = re.compile(r"(?<=\w)[@.+%](?=\w)|(?<=[^\W_])_(?=[^\W_])")
_NAME = re.compile(r"[\w.%+@-]+")
_ABBREVIATION = re.compile(r"\w(?:\.\w)+")
_CONTEXT_WORD = re.compile(r"[^\s\"']+")
_CONTEXT_CHARS = 60
_BEFORE_NAME = frozenset("\"'=:<>[](){},;")
#: Kinds of identifiers without a known form: any, or e-mail only.
ANY, NAME = -1, -2

_FINDS = "array<struct<start:bigint,kind:int,end:bigint,by_form:boolean>>"

Span = tuple[int, int, int]  # start, position in KINDS, end


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def spans_by_form(text: str) -> list[Span]:
    """Personal data with a known form, by start and kind."""
    out: list[Span] = []
    done = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < m.start():
            done = m.end()
            out.append((start, 0, done))
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split("."))):
            out.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                out.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def _context(text: str, at: int) -> str:
    """The pattern of what starts at ``at``: up to two words before it on its
    line, in lower case, digits as 0; empty if there is none."""
    before = text[max(0, at - _CONTEXT_CHARS) : at].rpartition("\n")[2]
    return re.sub(r"[0-9]+", "0", " ".join(_CONTEXT_WORD.findall(before)[-2:]).lower())


def _other_identifiers(text: str, known: list[Span]) -> Iterator[tuple[int, int, int]]:
    """(start, kind, end) of what may be an identifier and overlaps nothing known.

    The kind is ``ANY`` with at least four digits and ``NAME`` for what can only be an e-mail name."""
    taken: list[tuple[int, int]] = []
    for a, _, b in known:  # by start
        if taken and a < taken[-1][1]:
            taken[-1] = taken[-1][0], max(b, taken[-1][1])
        else:
            taken.append((a, b))
    numbers: list[tuple[int, int]] = []
    i = at = 0
    while m := _IDENTIFIER.search(text, at):
        start, at = m.span()
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        end = at
        if i < len(taken) and taken[i][0] < end:
            end, at = taken[i]
            if end <= start or text[end - 1] not in " (":  # what is known is part of the same run
                continue
        value = text[start:end].rstrip(" (.!?-/")
        if sum("0" <= c <= "9" for c in value) >= 4:
            numbers.append((start, start + len(value)))
            yield start, ANY, start + len(value)
    taken = sorted(taken + numbers)
    i = done = 0
    for m in _NAME_SIGN.finditer(text):
        if m.start() < done:
            continue
        start = m.start()
        while start > done and (text[start - 1].isalnum() or text[start - 1] in "_.%+-@"):
            start -= 1
        done = _NAME.match(text, m.start()).end()
        value = text[start:done].rstrip(".%+@-")
        end = start + len(value)
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if ((i == len(taken) or taken[i][0] >= end) and any(map(str.isalpha, value)) and not _ABBREVIATION.fullmatch(value)
                and (not start or text[start - 1] in _BEFORE_NAME or text[start - 1].isspace()) and text[done : done + 1] != "/"):
            yield start, NAME, end


def _text_id(text: str) -> bytes:
    return xxhash.xxh3_128_digest(text.encode())


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pattern, instance, kind) of each identifier; kind is ``ANY`` or ``NAME`` if its form is unknown."""
    for part in W.slices(batches, "text"):
        rows = set()
        for text in part.column(0).to_pylist():
            if text:
                known = spans_by_form(text)
                for start, kind, end in [*known, *_other_identifiers(text, known)]:
                    if pattern := _context(text, start):
                        value = text[start:end].lower().encode()
                        rows.add((pattern, xxhash.xxh64_intdigest(value) - (1 << 63), kind))
        if rows:
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(next(columns), pa.string()), pa.array(next(columns), pa.int64()), pa.array(next(columns), pa.int32())],
                names=["pattern", "instance", "kind"])


def learn_patterns(docs: DataFrame, text: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """(pattern, kind, n) of the patterns that announce personal data, with the
    kind's position in :data:`KINDS` and the number of instances."""
    links = reliable_checkpoint(
        docs.select(F.col(text).alias("text")).mapInArrow(_links, "pattern string, instance long, kind int").distinct())
    scores = [f"s{k}" for k in range(len(KINDS))]
    scored = links.select("*", *[(F.col("kind") == k).cast("double").alias(s) for k, s in enumerate(scores)])
    sure = [f"c{k}" for k in range(len(KINDS))]
    # what can only be an e-mail name says nothing about other kinds
    email, named = KINDS.index("email"), F.col("kind") == NAME
    size = [F.col("n") if k == email else F.col("n") - F.col("names") for k in range(len(KINDS))]
    for _ in range(rounds):
        by_pattern = with_group_values(
            scored, ["pattern"], {"n": ("sum", F.lit(1)), "names": ("sum", named.cast("int")), **{f"t{k}": ("sum", F.col(s)) for k, s in enumerate(scores)}},
            F.col("instance")
        ).select("pattern", "instance", "kind",
                 *[F.when(size[k] >= MIN_INSTANCES, F.col(f"t{k}") / size[k]).otherwise(0.0).alias(c)
                   for k, c in enumerate(sure)])
        confident = reliable_checkpoint(by_pattern)
        scored = reliable_checkpoint(with_group_values(
            confident, ["instance"], {f"m{k}": ("max", F.col(c)) for k, c in enumerate(sure)}, F.col("pattern")
        ).select("pattern", "instance", "kind",
                 *[F.when(F.col("kind") >= 0, (F.col("kind") == k).cast("double"))
                   .when((F.col(f"m{k}") >= 0.5) & (F.lit(k == email) | ~named), F.col(f"m{k}")).otherwise(0.0).alias(s) for k, s in enumerate(scores)]))
    best = F.greatest(*[
        F.struct(F.when(size[k] >= MIN_INSTANCES, F.col(f"t{k}") / size[k]).alias("sure"), F.col(f"seeds{k}").alias("seeds"),
                 F.lit(k).alias("k")) for k in range(len(KINDS))])
    return reliable_checkpoint(
        scored.groupBy("pattern").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(named).alias("names"), *[F.sum(s).alias(f"t{k}") for k, s in enumerate(scores)],
            *[F.count_if(F.col("kind") == k).alias(f"seeds{k}") for k in range(len(KINDS))])
        .select("pattern", "n", best.alias("best")).where((F.col("best.sure") >= MIN_CONFIDENCE) & (F.col("best.seeds") > 0))
        .select("pattern", F.col("best.k").alias("kind"), "n"))


def _with_finds(rows: DataFrame, rounds: int) -> DataFrame:
    """``rows`` of ``doc`` and ``text`` with ``finds``: start, position in
    :data:`KINDS`, end and ``by_form`` of each, in this order."""
    patterns = learn_patterns(rows, "text", rounds)
    most = patterns.orderBy(F.desc("n"), "pattern").limit(SHARED_PATTERNS).collect()
    shared = rows.sparkSession.sparkContext.broadcast({r.pattern: r.kind for r in most})
    find = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("by_form", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        announced = shared.value
        for part in W.slices(batches, "text"):
            out, ids = [], []
            for value in part.column(1).to_pylist():
                known = spans_by_form(value) if value else []
                finds = [(*x, True) for x in known]
                if value and announced:
                    for a, may_be, b in _other_identifiers(value, known):
                        k = announced.get(_context(value, a))
                        if k is not None and (may_be == ANY or KINDS[k] == "email"):
                            finds.append((a, k, b, False))
                out.append([dict(zip(("start", "kind", "end", "by_form"), x, strict=True)) for x in sorted(finds)])
                ids.append(_text_id(value or ""))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(out, pa.list_(find)), pa.array(ids, pa.binary())], names=["doc", "text", "finds", "text_id"])

    schema = rows.select("*", F.lit(None).cast(_FINDS).alias("finds"), F.lit(None).cast("binary").alias("text_id")).schema
    found = rows.mapInArrow(run, schema)
    if len(most) < SHARED_PATTERNS or patterns.count() == len(most):
        return found.drop("text_id")

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        announced = shared.value
        for part in W.slices(batches, "text"):
            out = []
            for value in part.column(0).to_pylist():
                if value:
                    text_id = _text_id(value)
                    for a, may_be, b in _other_identifiers(value, spans_by_form(value)):
                        if (pattern := _context(value, a)) and pattern not in announced:
                            out.append({"pattern": pattern, "text_id": text_id, "start": a, "end": b, "may_be": may_be})
            yield pa.RecordBatch.from_pylist(out, pa.schema(
                [("pattern", pa.string()), ("text_id", pa.binary()), ("start", pa.int64()), ("end", pa.int64()), ("may_be", pa.int32())]))

    open_ones = rows.select("text").mapInArrow(others, "pattern string, text_id binary, start long, end long, may_be int").distinct()
    asked = reliable_checkpoint(open_ones.unionByName(patterns.select("pattern", "kind"), allowMissingColumns=True))
    more = (
        with_group_values(asked, ["pattern"], {"announced": ("max", F.col("kind"))}, F.struct("text_id", "start"))
        .where(F.col("text_id").isNotNull() & F.col("announced").isNotNull()
               & ((F.col("may_be") == ANY) | (F.col("announced") == KINDS.index("email"))))
        .groupBy("text_id").agg(F.collect_list(
            F.struct("start", F.col("announced").alias("kind"), "end", F.lit(False).alias("by_form"))).alias("more")))
    return found.join(more, "text_id", "left").select(
        "doc", "text", F.array_sort(F.concat("finds", F.coalesce("more", F.array().cast(_FINDS)))).alias("finds"))


def find_personal_data(docs: DataFrame, text: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """``docs`` with ``personal_data``: kind, start, end (in code points, end
    exclusive) and ``by_form`` of each find, by start, then in the order of :data:`KINDS`.

    Finds by form of different kinds may overlap; finds by context overlap no
    find by form. A missing text has none. Texts and identifiers may have any length;
    time grows in proportion. Repeated rows each get their finds. A column of that name
    is replaced.
    """
    kept = docs.drop("personal_data")
    kinds = F.array(*map(F.lit, KINDS))
    return _with_finds(packed(kept, text), rounds).select(*columns_of(kept, text), F.transform("finds", lambda x: F.struct(
        F.get(kinds, x.kind).alias("kind"), x.start.alias("start"), x.end.alias("end"), x.by_form.alias("by_form"))).alias("personal_data"))


def _redacted(text: str, finds: list[dict]) -> str:
    kept, done = [], 0
    for x in finds:
        if x["start"] >= done:
            kept += [text[done : x["start"]], f"[{KINDS[x['kind']].upper()}]"]
        done = max(done, x["end"])
    return "".join([*kept, text[done:]])


def redact(docs: DataFrame, text: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """``docs`` with each piece of personal data replaced by its kind, as in ``[EMAIL]``."""
    rows = packed(docs, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.slices(batches, "text"):
            doc, texts, finds = part.columns
            finds = finds.to_pylist()
            if any(finds):
                values = [_redacted(v, f) if f else v for v, f in zip(texts.to_pylist(), finds, strict=True)]
                texts = pa.array(values, texts.type)
            yield pa.RecordBatch.from_arrays([doc, texts], names=["doc", "text"])

    return _with_finds(rows, rounds).mapInArrow(run, rows.schema).select(*columns_of(docs, text))
