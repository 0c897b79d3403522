"""Personal data replaced by surrogates of the same kind.

E-mail addresses, telephone numbers, IP addresses, payment cards and names are detected; names by a title, and where
they return in the same text without one. Each distinct value gets one surrogate, derived from a secret key, and
without the key nobody can go back. Values are compared without their form: a number is its digits, however they are
grouped, and a name is its surname and its first names, whatever title stands before them. So the same person stays the
same person in every document.

Surrogates keep what a model could learn from: letters stay letters of their script and case, digits stay digits,
punctuation stays in place, cards keep a right or wrong check digit, first names keep the gender of their title. Two values
never share a surrogate; that is checked over the whole corpus, and a value that loses draws again.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.llm.staging import documents, map_batches, stage

#: Session setting with the secret key. Without it every run draws a key of its own.
KEY_SETTING = "spark.gatewatch.surrogates.key"

MEN = ["Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr"]
WOMEN = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mlle", "Señora", "Sra"]
EITHER = ["Dr", "Prof"]
_NAME = r"[^\W\d_][^\W\d_'’-]+(?:[-'’][^\W\d_]+)*"
_PATTERN = re.compile(
    r"(?P<email>[\w.+%-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    r"|(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d))"
    r"|(?P<card>(?<![\w.+-])\d(?:[ -]?\d){12,18}(?![\w-]))"
    r"|(?P<phone>(?<![\w.])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})|\(\d{2,4}\)|\d{3}(?=[ .-]\d{3}[ .-]\d{4}))(?:[ .-]?\d{2,4}){2,4}(?![\w-]))"
    rf"|\b(?P<title>{'|'.join(MEN + WOMEN + EITHER)})\b\.?[ ](?P<name>{_NAME}(?:[ ]{_NAME}){{0,2}})")
#: What every text with an entity matches, in Java's syntax: such texts alone are searched in full.
TRIGGER = rf"@|\d[\d ().-]{{5,}}\d|\b({'|'.join(MEN + WOMEN + EITHER)})\b\.? "

_WORD = re.compile(_NAME)
_POSSESSIVE = re.compile(r"['’][sS]$")
#: Country codes that begin with 1 or 7 have one digit; where others end, a separator shows.
_COUNTRY = re.compile(r"\+(?:[17]|\d{1,3}(?=\D))")

_ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "абвгдежзийклмнопрстуфхцчшщъыьэюя",
              "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ", "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ"]
_PLACE = {c: (a, i) for a in _ALPHABETS for i, c in enumerate(a)}
_SYLLABLES = {"latin": ("bdfgklmnprstv", "aeiou", {"m": "n", "f": "a", "": "i"}), "cyrillic": ("бдгклмнпрств", "аеиоу", {"m": "н", "f": "а", "": "и"}),
              "greek": ("βγδκλμνπρστφ", "αειου", {"m": "ν", "f": "α", "": "ι"})}


def _draw(key: bytes, *parts: object) -> int:
    return int.from_bytes(hashlib.blake2b(repr(parts).encode("utf-8", "surrogatepass"), key=key, digest_size=32).digest(), "big")


def same_format(key: bytes, text: str, *tweak: object) -> str:
    """A keyed one-to-one replacement among all texts of the same format: letters by letters of the alphabet and case, digits
    by digits, anything else unchanged. Halves of the text alternately shift each other (a Feistel network)."""
    at = [i for i, c in enumerate(text) if c in _PLACE]
    alphabets, places = [_PLACE[text[i]][0] for i in at], [_PLACE[text[i]][1] for i in at]
    if len(at) == 1:
        places[0] = (places[0] + _draw(key, tweak, text[:at[0]], text[at[0] + 1:])) % len(alphabets[0])
    for turn in range(8 if len(at) > 1 else 0):
        shifted, by = (range(0, len(at), 2), range(1, len(at), 2))[::1 if turn % 2 else -1]
        drawn = _draw(key, tweak, turn, len(text), [places[i] for i in by])
        for i in shifted:
            if drawn < 1 << 32:
                drawn = _draw(key, tweak, turn, i, [places[j] for j in by])
            drawn, step = divmod(drawn, len(alphabets[i]))
            places[i] = (places[i] + step) % len(alphabets[i])
    out = list(text)
    for i, alphabet, place in zip(at, alphabets, places, strict=True):
        out[i] = alphabet[place]
    return "".join(out)


def _until(good: Callable[[str], bool], key: bytes, text: str, *tweak: object) -> str:
    """``same_format`` repeated until the result is as good as ``text`` is; that stays one-to-one."""
    was, out = good(text), same_format(key, text, *tweak)
    while good(out) != was:
        out = same_format(key, out, *tweak)
    return out


def check_digit(digits: str) -> int:
    """The Luhn digit that completes a card number."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _public(ip: str) -> bool:
    parts = ip.split(".")
    return all(p == str(int(p)) and int(p) < 256 for p in parts) and 0 < int(parts[0]) < 224 and parts[0] not in ("10", "127")


def _name(key: bytes, word: str, kind: str, attempt: int) -> str:
    """A made-up name in lower case, in the script of ``word``, with an ending for its gender."""
    gender = kind.partition("-")[2]
    script = "cyrillic" if "а" <= word[0] <= "я" else "greek" if "α" <= word[0] <= "ω" else "latin"
    if script == "latin" and ord(word[0]) > 0x24F:
        return "".join(chr(0x4E00 + _draw(key, word, attempt, i) % 20_000) if "一" <= c <= "鿿" else c for i, c in enumerate(word))
    consonants, vowels, ends = _SYLLABLES[script]
    drawn, out = _draw(key, word, kind, attempt), ""
    for _ in range(3 + attempt):
        drawn, c = divmod(drawn, len(consonants))
        drawn, v = divmod(drawn, len(vowels))
        out += consonants[c] + vowels[v]
    return out[:-1] + ends[gender] if gender == "f" else out + (ends[gender] if gender == "m" else consonants[drawn % len(consonants)] + ends[""])


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The replacement of a value; ``attempt`` gives others where one is taken. Kinds and values are those of ``find``."""
    if kind == "email":
        local, _, domain = value.partition("@")
        host, _, top = domain.rpartition(".")
        return f"{same_format(key, local, domain, attempt)}@{same_format(key, host, top, attempt)}.example"
    if kind == "ip":
        return _until(_public, key, value, kind, attempt) if _public(value) else "10." + ".".join(
            str(_draw(key, value, attempt, i) % 256) for i in range(3))
    if kind == "card":
        off = (int(value[-1]) - check_digit(value[:-1])) % 10
        new = value[0] + same_format(key, value[1:-1], kind, value[0], attempt)
        return new + str((check_digit(new) + off) % 10)
    if kind == "phone":
        return _until(lambda x: x[0] > "1", key, value, kind, attempt)
    return _name(key, value, kind, attempt)


def written_like(kind: str, new: str, old: str) -> str:
    """A surrogate in the form of the mention it replaces: its grouping of digits, country code, or upper and lower case."""
    if kind in ("card", "phone"):
        head = _COUNTRY.match(old)[0] if kind == "phone" and _COUNTRY.match(old) else ""
        digits = iter(new)
        return head + "".join(next(digits) if c.isdecimal() else c for c in old[len(head):])
    if kind == "email":
        return "".join(n.upper() if o.isupper() else n for n, o in zip(new, old, strict=False)) + new[len(old):]
    if kind == "ip":
        return new
    return new.upper() if old.isupper() and len(old) > 1 else new[0].upper() + new[1:] if old[0].isupper() else new


def _same(kind: str, text: str) -> str:
    """What all forms of a value have in common."""
    if kind == "phone":
        country = _COUNTRY.match(text)
        text = text[country.end():] if country else text
    return re.sub(r"\D", "", text) if kind in ("card", "phone") else text.lower()


def find(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and value of every entity, in order.

    Kinds: email, ip, card, phone, surname, and first-m, first-f or first- by the title's gender. Each word of a name is an
    entity. After a title the last word is the surname, unless it stands alone and is a first name elsewhere in the text.
    Once a text has a name after a title, its words are found in all of the text where they begin with a capital.
    """
    out, titled = [], []
    own: dict[int, str] = {}  # kinds of first names right after a title with a gender, by their place
    for m in _PATTERN.finditer(text):
        if m.lastgroup != "name":
            out.append((m.start(), m.end(), m.lastgroup, _same(m.lastgroup, m[0])))
            continue
        words = []
        for w in _WORD.finditer(text, m.start("name"), m.end("name")):
            if w[0][0].islower():
                break
            words.append(_POSSESSIVE.sub("", w[0]).lower())
            if len(words[-1]) < len(w[0]):
                break  # a possessive ends the name
        gender = "m" if m["title"] in MEN else "f" if m["title"] in WOMEN else ""
        titled.append((gender, words))
        if gender and len(words) > 1:
            own[m.start("name")] = f"first-{gender}"
    known: dict[str, str] = {}
    for gender, words in titled:
        for w in words[:-1]:
            if known.get(w, "first-") == "first-":
                known[w] = f"first-{gender}"
    for _, words in titled:
        if words and (len(words) > 1 or words[0] not in known):
            known.setdefault(words[-1], "surname")
    if not known:
        return out
    names, at = [], 0
    for w in _WORD.finditer(text):
        word = _POSSESSIVE.sub("", w[0])
        if word.lower() in known and not word[0].islower():
            while at < len(out) and out[at][1] <= w.start():
                at += 1
            if at == len(out) or out[at][0] >= w.end():
                names.append((w.start(), w.start() + len(word), own.get(w.start(), known[word.lower()]), word.lower()))
    return sorted(out + names)


def _detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(row, *e) for row, text in zip(batch.column("row").to_pylist(), batch.column("text"), strict=True) for e in find(text.as_py())]
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], ["row", "start", "stop", "kind", "value"])


def _with_gender(found: DataFrame) -> DataFrame:
    """Entities in which a first name without a gender, as after "Dr", has the one that it mostly has in the corpus."""
    count = [F.count_if(F.col("kind") == f"first-{g}") for g in "fm"]
    usual = found.where("kind IN ('first-m', 'first-f')").groupBy("value").agg(
        F.when(count[0] >= count[1], "first-f").otherwise("first-m").alias("usual"))
    open_, rest = found.where("kind = 'first-'"), found.where("kind <> 'first-'")
    return rest.union(open_.join(usual, "value", "left").select("row", "start", "stop", F.coalesce("usual", "kind").alias("kind"), "value"))


def surrogate_table(entities: DataFrame, key: bytes) -> DataFrame:
    """``kind``, ``value`` and ``surrogate`` of distinct entities; no two share a surrogate, and none is another's value."""
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [surrogate(key, *x) for x in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], ["kind", "value", "attempt", "surrogate"])

    schema = "kind string, value string, attempt int, surrogate string"
    entities = stage(entities.select("kind", "value").distinct(), "entities")
    tasks = int(entities.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # the table is small, drawing is slow
    named = stage(map_batches(entities.repartition(tasks, "value").withColumn("attempt", F.lit(0)), draw, schema), "surrogates")
    while True:
        # Of several with one surrogate the first keeps it; so does nobody whose surrogate is a value of the corpus.
        first = F.min(F.struct("attempt", "kind", "value"))
        shared = named.groupBy("surrogate").agg(first.alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
        twice = named.join(shared, "surrogate").where("kind <> first.kind OR value <> first.value").select("kind", "value")
        real = named.join(entities.select(F.col("value").alias("surrogate")).distinct(), "surrogate", "left_semi").select("kind", "value")
        losers = stage(twice.union(real).distinct(), "losers")
        if losers.isEmpty():
            return named.select("kind", "value", "surrogate")
        again = named.join(losers, ["kind", "value"], "left_semi").select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
        named = stage(named.join(losers, ["kind", "value"], "left_anti").select("kind", "value", "attempt", "surrogate")
                      .union(map_batches(again, draw, schema)), "surrogates")


def _splice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, edits in zip(batch.column("text"), batch.column("edits"), strict=True):
            text, parts, at = text.as_py(), [], 0
            for e in edits.as_py() or ():
                parts += [text[at:e["start"]], written_like(e["kind"], e["surrogate"], text[e["start"]:e["stop"]])]
                at = e["stop"]
            out.append("".join([*parts, text[at:]]))
        keep = [i for i, name in enumerate(batch.schema.names) if name not in ("text", "edits")]
        yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in keep), pa.array(out, pa.string())],
                                         [*(batch.schema.names[i] for i in keep), "text"])


def with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """``doc_id``, ``text`` with all detected entities replaced, and ``n_replaced``, for every row of ``docs``.

    Each word of a name counts as one replacement. Null and empty texts, and texts without entities, come back
    unchanged; very long texts are searched whole. Repeated rows get the same text.
    """
    whole = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    some = F.coalesce(F.col("text").rlike(TRIGGER), F.lit(False))
    found = stage(map_batches(whole.where(some).select("row", "text"), _detect,
                              "row long, start int, stop int, kind string, value string").distinct(), "entities")
    found = _with_gender(found)
    table = surrogate_table(found, key)
    edits = found.join(table, ["kind", "value"]).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop", "kind", "surrogate"))).alias("edits"))
    hit = whole.where(some).join(stage(edits, "edits"), "row", "left").select(
        "doc_id", F.coalesce(F.size("edits"), F.lit(0)).alias("n"), "text", "edits")
    hit = hit.withColumn("n_replaced", F.greatest("n", F.lit(0))).drop("n").select("doc_id", "n_replaced", "text", "edits")
    changed = map_batches(hit, _splice, "doc_id long, n_replaced int, text string")
    return whole.where(~some).select("doc_id", "text", F.lit(0).alias("n_replaced")).union(changed.select("doc_id", "text", "n_replaced"))


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by surrogates."""
    key = spark.conf.get(KEY_SETTING, None)
    return with_surrogates(documents(spark, folder), key.encode()[:64] if key else os.urandom(32))
