"""Personal data in texts, and the terms around it that give a person away.

Addresses and numbers are found by pattern. A term can still disclose whose
they were: corpus co-occurrence measures how much of an entity's information
a term carries, and terms above the disclosure threshold are marked for
removal, or for a general label where they only narrow the entity down. Most
entities occur in one text, so terms are also held against what entities have
in common: the domain of an address, the beginning of a number, and the kind.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from stintmart.llm import spans, texts
from stintmart.sources import tables

#: Kinds found by pattern, then terms to remove and terms to generalise.
KINDS = ("email", "ip", "card", "phone", "reveals", "narrows")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")
_TERM = re.compile(r"[^\W\d_]+")


def _emails(text: str) -> list[tuple[int, int]]:
    """Found from each @ outwards, which visits no other part of the text."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        m = _DOMAIN.match(text, at) if start < at else None
        if m:
            found.append((start, m.end()))
        done = m.end() if m else at + 1
        at = text.find("@", done)
    return found


def _luhn(digits: str) -> bool:
    d = np.frombuffer(digits.encode(), np.uint8) - 48
    twice = 2 * d[-2::-2].astype(int)
    return (int(d[-1::-2].sum()) + int((twice - 9 * (twice > 9)).sum())) % 10 == 0


def _short(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) < 4 and int(number or 0) <= 255


def patterns(text: str) -> list[spans.Span]:
    """Leftmost non-overlapping matches of each kind; a match that fails its check is dropped."""
    found = [(a, b, 0) for a, b in _emails(text)]
    for m in _IP.finditer(text) if "." in text else ():
        if all(map(_short, m[0].split("."))):
            found.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(d):
            found.append((*m.span(), 2))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((*m.span(), 3))
    return found


def _number(value: str) -> int:
    return xxhash.xxh64_intdigest(value.encode("utf-8", "surrogatepass")) - (1 << 63)


#: An entity itself, its group (``coarse``) or its kind (``coarse`` and ``general``).
ENTITY = T.StructType([T.StructField("entity", T.LongType()), T.StructField("coarse", T.BooleanType()), T.StructField("general", T.BooleanType())])
#: Bits in a filter of numbers, 2 MB, however large the corpus is.
_PLACES = 1 << 24
_FIELDS = [*[T.StructField(f"n_{k}", T.LongType()) for k in KINDS[:4]], T.StructField("base_sha256", T.StringType()),
           T.StructField("base", T.ArrayType(spans.MARK)), T.StructField("terms", T.ArrayType(T.LongType())),
           T.StructField("entities", T.ArrayType(ENTITY))]


def _group(value: str, kind: int) -> str:
    """An address's domain, an IP's first three numbers, a card's issuer or a phone number without its last four digits."""
    if kind < 2:
        return value.rpartition("@")[2].lower() if kind == 0 else value.rpartition(".")[0]
    digits = _NOT_DIGIT.sub("", value)
    return digits[:6] if kind == 2 else digits[:-4]


def _entities(text: str, found: list[spans.Span]) -> list[dict]:
    """Each entity by itself, and coarsely by its group and its kind."""
    out = set()
    for a, b, kind in found:
        out |= {(f"{kind}:{text[a:b]}", False, False), (f"{kind} group:{_group(text[a:b], kind)}", True, False), (f"{kind}", True, True)}
    return [{"entity": _number(name), "coarse": coarse, "general": general} for name, coarse, general in out]


def _scan(block: list[str]) -> list[list]:
    """Per text the values of ``_FIELDS``; its terms are listed only if it holds an entity."""
    found = [patterns(t) for t in block]
    return [*[[sum(s[2] == k for s in f) for f in found] for k in range(4)],
            [spans.digest(spans.written(f, KINDS)) for f in found],
            [[dict(zip(spans.MARK.names, s)) for s in f] for f in found],
            [list(map(_number, _terms(t))) if f else [] for t, f in zip(block, found)],
            [_entities(t, f) for t, f in zip(block, found)]]


def _terms(text: str) -> set[str]:
    return {m.lower() for m in set(_TERM.findall(text))}


def _filter(rows: DataFrame) -> np.ndarray:
    """A bit for each of ``_PLACES`` remainders: whether one of the numbers in the only column has it."""
    place = F.pmod(F.col(rows.columns[0]), F.lit(_PLACES)) + 1  # Spark numbers places and the 4 KB buckets that hold them from 1 on
    rows = rows.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    buckets = np.zeros((_PLACES // 32768, 4096), np.uint8)
    for r in rows.collect():
        buckets[r.bucket - 1] = np.frombuffer(bytes(r.bits), np.uint8)
    return buckets.ravel()


def _passes(numbers: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which of the numbers the filter may hold; all that it does hold are among them."""
    place = numbers % _PLACES
    return (bits[place // 8] >> (place % 8).astype(np.uint8) & 1).astype(bool)


def term_documents(docs: DataFrame, terms: DataFrame, held: int = 500_000) -> DataFrame:
    """(term, n_docs): different texts of the whole corpus that hold each of ``terms(term)``, and perhaps some others.

    Filters of fixed size tell which terms nobody asks for and which texts have
    no copies. The terms of texts without copies are added up before anything is
    shuffled; only texts that may have copies travel, as the numbers of their terms.
    """
    keyed = docs.select("text", texts.text_key(F.col("text")).alias("text_key"))
    copied = keyed.groupBy("text_key").agg(F.count("*").alias("n")).where("n > 1").select("text_key")
    shared = docs.sparkSession.sparkContext.broadcast((_filter(terms), _filter(copied)))
    schema = pa.schema([("text_key", pa.int64()), ("added_up", pa.int64()), ("terms", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, maybe_copied = shared.value
        counts, made = Counter(), TaskContext.get().partitionId() << 32

        def added_up() -> pa.RecordBatch:
            numbers = np.fromiter(map(_number, counts), np.int64, len(counts))
            good = _passes(numbers, asked)
            times = np.fromiter(counts.values(), np.int64, len(counts))[good]
            return pa.RecordBatch.from_arrays([pa.array([0]), pa.array([made]), pa.array([numbers[good]], schema.types[2]),
                                               pa.array([times], schema.types[3])], schema=schema)

        for batch in batches:
            for block in texts.blocks(batch):
                keys = block.column("text_key").to_numpy()
                keys_out, terms_out = [], []
                for text, key, again in zip(block.column("text"), keys.tolist(), _passes(keys, maybe_copied).tolist()):
                    found = _terms(text.as_py() or "")
                    if again:
                        numbers = np.fromiter(map(_number, found), np.int64, len(found))
                        keys_out.append(key)
                        terms_out.append(numbers[_passes(numbers, asked)])
                    else:
                        counts.update(found)
                n = len(keys_out)
                yield pa.RecordBatch.from_arrays([pa.array(keys_out, pa.int64()), pa.nulls(n, pa.int64()), pa.array(terms_out, schema.types[2]),
                                                  pa.nulls(n, schema.types[3])], schema=schema)
                if len(counts) >= held:
                    yield added_up()
                    counts.clear()
                    made += 1
        yield added_up()

    parts = keyed.mapInArrow(run, "text_key long, added_up long, terms array<long>, times array<long>")
    return parts.dropDuplicates(["text_key", "added_up"]).select(F.posexplode("terms").alias("place", "term"), "times").select(
        "term", F.coalesce(F.get("times", F.col("place")), F.lit(1)).alias("n")).groupBy("term").agg(F.sum("n").alias("n_docs"))


def _pairs(once: DataFrame) -> DataFrame:
    """(text_key, term, entity, coarse, n_entity): each term of a text with each of its entities that other texts hold, too.

    An entity of one text has no share of its own in ``disclosing_terms``; its group and kind stand for it.
    """
    held = once.select("text_key", F.inline("entities"))

    def often(some: DataFrame) -> DataFrame:
        return some.groupBy("entity").agg(F.count("*").alias("n_entity")).where("n_entity > 1")

    # The four kinds occur in very many texts; as there are only four, their counts go to the texts.
    kinds, others = held.where("general"), held.where("NOT general")
    entities = kinds.join(F.broadcast(often(kinds)), "entity").unionByName(others.join(often(others), "entity")).groupBy("text_key").agg(
        F.collect_list(F.struct("entity", "coarse", "n_entity")).alias("held"))
    return once.select("text_key", "terms").join(entities, "text_key").select(
        "text_key", F.explode("terms").alias("term"), "held").select("text_key", "term", F.inline("held"))


def _only(once: DataFrame, terms: DataFrame) -> DataFrame:
    """``once`` with its lists of terms cut down to those of ``terms(term)``, and perhaps a few others."""
    shared = once.sparkSession.sparkContext.broadcast(_filter(terms))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("terms")
            lists = [x[_passes(x, shared.value)] for x in (t.values.to_numpy() for t in batch.column("terms"))]
            yield batch.set_column(at, batch.schema.field(at), pa.array(lists, batch.schema.types[at]))

    return once.mapInArrow(run, once.schema)


def disclosing_terms(pairs: DataFrame, once: DataFrame, docs: DataFrame, reveals: float = 0.9, narrows: float = 0.75) -> DataFrame:
    """(term, entity, kind) of the terms that disclose an entity, from ``pairs(text_key, term, entity, coarse, n_entity)``.

    ``once(text_key, terms)`` are the texts that hold an entity, without their
    copies. A term is in at least as many texts as in those; where even that
    number keeps it below ``narrows``, the rest of the corpus need not be asked.

    Disclosure is pointwise mutual information over the entity's information
    content, log(p / q) / log(1 / q), where q is the entity's share of all texts
    and p its share of the term's texts: 1 if the term occurs only with the
    entity, 0 if it occurs as often without it. A pair seen in one text tells
    nothing by itself, or any rare word would disclose; there the coarse entities
    decide, and a term that discloses one narrows down those it stands for. Their
    p is smoothed, as chance meetings are common: one text, the one to be judged,
    is left out, and half a text at the rate q is added. All counts are of
    different texts, so copies change nothing.
    """
    total = docs.agg(F.count_distinct(texts.text_key(F.col("text")))).first()[0]
    q = F.col("n_entity") / F.lit(total)

    def share(n_docs: str) -> Column:
        p = F.when(F.col("coarse"), (F.col("n_both") - 1 + q / 2) / (F.col(n_docs) - 0.5)).otherwise(F.col("n_both") / F.col(n_docs))
        return F.log(p / q) / -F.log(q)

    joint = pairs.groupBy("term", "entity", "coarse", "n_entity").agg(F.count("*").alias("n_both")).where(
        (F.col("n_both") > 1) & (F.col("n_entity") < total))
    near = once.select(F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("n_near"))
    possible = texts.stage(joint.join(near, "term").where(share("n_near") >= narrows - 1e-9).drop("n_near"), "possible")
    return possible.join(term_documents(docs, possible.select("term")), "term").withColumn("share", share("n_docs")).where(
        F.col("share") >= narrows).select("term", "entity", F.when((F.col("share") >= reveals) & ~F.col("coarse"), 4).otherwise(5).alias("kind"))


def _occurrences(text: str, base: list[dict], disclosing: dict[int, int]) -> list[dict]:
    """Every place of a disclosing term in the text, outside any entity."""
    kinds = {w: disclosing.get(_number(w.lower())) for w in set(_TERM.findall(text))}
    starts = sorted(s["start"] for s in base)
    ends = list(accumulate((s["end"] for s in sorted(base, key=lambda s: s["start"])), max))
    out = []
    for m in _TERM.finditer(text):
        if kinds[m[0]]:
            before = bisect_left(starts, m.end())  # entities that start before the term ends
            if not before or ends[before - 1] <= m.start():
                out.append(dict(zip(spans.MARK.names, (*m.span(), kinds[m[0]]))))
    return out


def _with_marks(found: DataFrame, docs: DataFrame) -> DataFrame:
    """``found(text_key, text, base, terms, entities, ...)`` with ``marks``: its entities and the terms that disclose them."""
    once = texts.stage(found.select("text_key", "terms", "entities").dropDuplicates(["text_key"]), "terms")
    pairs = _pairs(once)
    disclosing = texts.stage(disclosing_terms(pairs, once, docs), "disclosing")
    terms = _pairs(_only(once, disclosing.select("term"))).join(disclosing, ["term", "entity"]).groupBy(
        "text_key", "term").agg(F.min("kind").alias("kind")).groupBy("text_key").agg(
        F.collect_list(F.struct("term", "kind")).alias("disclosing"))
    rows = found.drop("terms", "entities")
    marks = T.StructField("marks", T.ArrayType(spans.MARK))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for text, base, terms in zip(*(batch.column(c).to_pylist() for c in ("text", "base", "disclosing"))):
                made.append(base + (_occurrences(text, base, {t["term"]: t["kind"] for t in terms}) if terms else []))
            names = batch.schema.names[:-1]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(made, to_arrow_type(marks.dataType))],
                                             names=[*names, "marks"])

    joined = rows.join(terms, "text_key", "left").select(*rows.columns, "disclosing")
    return joined.mapInArrow(run, T.StructType([*rows.schema, marks]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: counts by pattern, their digest, and all spans.

    ``spans`` adds to the pattern matches every occurrence, anywhere in the
    text, of the terms that reveal one of its entities or narrow it down. A
    NULL or empty text has none. Repeated rows are each reported and count as
    one text. An empty table gives an empty result.
    """
    keyed = docs.select("doc_id", "text", texts.text_key(F.col("text")).alias("text_key"))
    found = texts.map_texts(keyed, ["doc_id", "text", "text_key"], _scan, _FIELDS)
    # Only texts with an entity are read again.
    found = texts.stage(found.withColumn("text", F.when(F.size("base") > 0, F.col("text"))), "personal")
    out = ["doc_id", *[f"n_{k}" for k in KINDS[:4]], "base_sha256"]
    marked = _with_marks(found.where("size(base) > 0"), docs)
    return found.where("size(base) = 0").select(*out, F.lit("").alias("spans")).unionByName(
        marked.select(*out, spans.merged(F.col("marks"), spans.no_marks(), KINDS).alias("spans")))


def sanitise(docs: DataFrame, labels: Sequence[str] = ("[EMAIL]", "[IP]", "[CARD]", "[PHONE]", "", "[TERM]")) -> DataFrame:
    """``docs`` with personal data replaced by labels, revealing terms removed and narrowing ones generalised."""
    needed, held = ("text",), ("text", "others")
    found = texts.map_texts(texts.packed(docs, needed), held, lambda block: _scan(block)[-3:], _FIELDS[-3:])
    plain = found.where("size(base) = 0").select(*texts.unpacked(docs.columns, needed))
    found = texts.stage(found.where("size(base) > 0").withColumn("text_key", texts.text_key(F.col("text"))), "personal")
    replaced = spans.replace_marked(_with_marks(found, docs), labels, held)
    return plain.unionByName(spans.with_length(replaced.select(*texts.unpacked(docs.columns, needed))))


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and disclosing terms in every document."""
    return find_personal_data(tables.read_table(spark, data_dir, "documents"))
