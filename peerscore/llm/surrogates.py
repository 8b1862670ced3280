"""Replacement of personal data and secrets by surrogates of the same form.

A surrogate depends on the key and the value alone, so one value has the same
surrogate everywhere and no table of values is needed. Values of one form are
permuted among themselves: a keyed cipher numbers them, and each gets the
value with the next number. Two values therefore never share a surrogate, and
none is its own. Before texts are changed, all values found are checked for
that. Each word of a name is replaced by itself, so that a surname alone still
means the person named in full before.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Common given names by script and gender, for surrogates that agree with the text around them.
NAMES = {
    ("latin", "f"): "Aisha Alice Ana Anna Anne Barbara Carla Carmen Chloe Clara Diana Elena Elizabeth Emily Emma Eva Fatima Hannah Helen Ines Ingrid Jane Jennifer Julia Karen Kate Laura Lena Linda Lisa Lucia Lucy Margaret Maria Marie Martha Mary Mei Michelle Nina Nora Olivia Patricia Paula Priya Rosa Sara Sarah Sofia Sophie Susan Teresa Ursula Vera Yuki".split(),
    ("latin", "m"): "Adam Ahmed Albert Alexander Ali Andrew Anton Antonio Arjun Bob Brian Bruno Carlos Charles Chris Daniel David Emil Eric Felix Francisco George Hans Hassan Henry Hiroshi Hugo Ivan Jack James Javier Jim Joe John Jonas Jose Joseph Juan Kevin Klaus Leon Luca Lucas Luis Marco Mark Martin Michael Miguel Mohamed Mohammed Muhammad Oliver Omar Oscar Paul Pedro Peter Pierre Rahul Raj Richard Robert Simon Stefan Steven Thomas Tom Victor Wei William".split(),
    ("cyrillic", "f"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга Светлана Татьяна".split(),
    ("cyrillic", "m"): "Алексей Андрей Борис Дмитрий Иван Максим Николай Олег Павел Сергей".split(),
}
_LIST_OF = {name: names for names in NAMES.values() for name in names}

_UPPER, _LOWER = "[A-ZÀ-ÖØ-ÞА-ЯЁ]", "[a-zß-öø-ÿа-яё]"
_WORD = rf"{_UPPER}(?<!\w{_UPPER})(?:(?:['’]|a?c){_UPPER})?{_LOWER}{{1,30}}(?:-{_UPPER}{_LOWER}{{1,30}})?(?!\w|[^\S\n]*=)"  # what a value is assigned to is no name
_CAPITALS = re.compile(rf"{_WORD}(?: {_WORD})*")
#: What stands before a name, whatever the name is.
_TITLES = {"Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora"}
_BEFORE_SURNAMES = tuple(f"{title}. " for title in ("Mr", "Mrs", "Ms", "Dr", "Prof"))
_BEFORE_NAMES = ("name is ", "name: ", "egards,\n", "incerely,\n")
_PATTERNS = {
    "email": r"[A-Za-z0-9_.+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}\b",
    "secret": r"\bAKIA[0-9A-Z]{16}\b|\b(?:sk|ghp|gho|xox[abp])[-_][A-Za-z0-9_-]{16,}",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "card": r"(?<![\d-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?![\d-]*\d)",
    "identity": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]*\d)",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\w.])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)|(?<![\w.-])\d{3}[ .-]\d{3}[ .-]\d{4}(?![\d-])",
}
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern.replace(chr(92) + '1', '(?P=gap)').replace('([ -]?)', '(?P<gap>[ -]?)')})" for kind, pattern in _PATTERNS.items()))
#: Words in any case before a secret of any form.
_KEYWORDS = ["password", "passwd", "token", "secret", "api_key"]
_ASSIGNED = re.compile(rf"(?i:{'|'.join(_KEYWORDS)})[^\S\n]*=[^\S\n]*[\"']?(?P<value>(?<=\")[^\"\n]{{6,}}|(?<=')[^'\n]{{6,}}|(?<![\"'])[^\s\"']{{6,}})")
#: Texts without a digit, an @ or one of these hold nothing that the other patterns find.
_HINTS = ["AKIA", "sk-", "sk_", "ghp", "gho", "xox"]
#: Beginnings that tell what service a key is for.
_PREFIX = re.compile(r"(?:AKIA|(?:sk|ghp|gho|xox[abp])[-_])(?=.*[A-Za-z0-9]{8})", re.S)
_DIGIT = re.compile("[0-9]")

_ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ"]
_BLOCK = 64  # characters
_VOWELS = "aeiou"
_SETS = {c: s for s in _ALPHABETS for c in s}
_SOUNDS = _SETS | {c: s for group in (_VOWELS, _VOWELS.upper(), *("".join(x for x in a if x.lower() not in _VOWELS) for a in _ALPHABETS[1:3])) for s in [group] for c in group}


class Cipher:
    """Keyed permutations of the numbers below any bound."""

    def __init__(self, key: bytes):
        self._key = key

    def _add(self, form: str, turn: int, half: int, bound: int) -> int:
        digest = hmac.new(self._key, f"{form}|{turn}|{half}".encode(), hashlib.sha256).digest()
        return int.from_bytes(digest, "big") % bound

    def next(self, form: str, number: int, bound: int) -> int:
        """The number that follows ``number`` in an order which key and form decide."""
        if bound < 2:
            return number
        width = 1
        while width * width < bound:
            width += 1 if bound < 1 << 20 else max(1, width // 2)
        sizes = (width, -(-bound // width))
        while True:  # numbers beyond the bound are passed over
            a, b = divmod(number, sizes[1])
            for turn in range(4):
                a = (a + self._add(form, 2 * turn, b, sizes[0])) % sizes[0]
                b = (b + self._add(form, 2 * turn + 1, a, sizes[1])) % sizes[1]
            a, b = divmod((a * sizes[1] + b + 1) % (sizes[0] * sizes[1]), sizes[1])
            for turn in reversed(range(4)):
                b = (b - self._add(form, 2 * turn + 1, a, sizes[1])) % sizes[1]
                a = (a - self._add(form, 2 * turn, b, sizes[0])) % sizes[0]
            number = a * sizes[1] + b
            if number < bound:
                return number

    def text(self, kind: str, text: str, sets: dict[str, str] = _SETS) -> str:
        """Another text with a letter for each letter and a digit for each digit.

        Long texts are changed block by block, in an order that the text before
        the block decides, so that every part changes and none gets the same result
        as another.
        """
        out, before = [], hashlib.sha256()
        for start in range(0, len(text), _BLOCK):
            block = text[start : start + _BLOCK]
            out.append(self._block(kind + before.hexdigest() if start else kind, block, sets))
            before.update(block.encode())
        return "".join(out)

    def _block(self, kind: str, text: str, sets: dict[str, str]) -> str:
        places = [sets.get(c) for c in text]
        form, number, bound = kind + "".join(s[0] if s else c for s, c in zip(places, text)), 0, 1
        for c, s in zip(text, places):
            if s:
                number, bound = number * len(s) + s.index(c), bound * len(s)
        number, out = self.next(form, number, bound), []
        for c, s in zip(reversed(text), reversed(places)):
            if s:
                number, k = divmod(number, len(s))
                c = s[k]
            out.append(c)
        return "".join(reversed(out))

    def surrogate(self, kind: str, value: str) -> str:
        """A value of the same kind and form."""
        if kind == "email":
            name, domain = value.rsplit("@", 1)
            return f"{self.text(kind, name + '@' + domain.lower())}.example"  # a domain that nobody can own
        if kind == "address":
            numbers = [int(n) for n in value.split(".")]
            number = self.next(kind, int.from_bytes(bytes(numbers), "big"), 1 << 32)
            return ".".join(map(str, number.to_bytes(4, "big")))
        if kind == "card":
            digits = re.sub(r"\D", "", value)
            body = self.text(kind, digits[:-1])
            last = (_check_digit(body) + int(digits[-1]) - _check_digit(digits[:-1])) % 10  # valid numbers stay valid
            new = iter(body + str(last))
            return re.sub(r"\d", lambda _: next(new), value)
        if kind == "name":
            return " ".join(map(self._name, value.split(" ")))
        if kind == "phone" and value.startswith("+"):
            country = re.match(r"\+\d{1,3}(?=\D)|\+", value)[0]
            return country + self.text(kind, value[len(country) :])
        if kind == "secret" and (prefix := _PREFIX.match(value)):
            return prefix[0] + self.text(kind, value[prefix.end() :])
        return self.text(kind, value)

    def _name(self, word: str) -> str:
        """A common given name for another of the same script and gender; any other word for one that is none."""
        if names := _LIST_OF.get(word):
            return names[self.next("given" + names[0], names.index(word), len(names))]
        while (word := self.text("family", word, _SOUNDS)) in _LIST_OF:
            pass
        return word


def _check_digit(body: str) -> int:
    """The digit that makes a card number valid."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in body[::-2])
    return -(doubled + sum(map(int, body[-2::-2]))) % 10


@cache
def _cipher(key: str) -> Cipher:
    return Cipher(key.encode())


def _kind(match: re.Match) -> str:
    return match.lastgroup if match.lastgroup != "gap" else "card"


def _person(text: str, start: int, words: list[str]) -> tuple[int, int]:
    """Which of the capitalised words at ``start`` are a person's name, as a range."""
    before = text[max(0, start - 12) : start]
    titled = next((i for i, word in enumerate(words[:-1], 1) if word in _TITLES), None)
    if titled:
        return titled, min(titled + 2, len(words))
    if before.endswith(_BEFORE_SURNAMES) or before.endswith(_BEFORE_NAMES) and len(words) == 2:
        return 0, min(2, len(words))
    given = next((i for i, word in enumerate(words[:-1]) if word in _LIST_OF), None)
    return (0, 0) if given is None else (given, given + 2)


def names(text: str, gaps: list[tuple[int, int]]) -> Iterator[tuple[str, str, int, int]]:
    """Names of persons within the given ranges, and the parts of these names wherever they stand alone.

    A part that the text also has in lower case is taken for an ordinary word.
    """
    runs = [(m.start(), m[0].split(" ")) for gap in gaps for m in _CAPITALS.finditer(text, *gap)]
    found = [_person(text, start, words) for start, words in runs]
    parts = {word for (_, words), (a, b) in zip(runs, found) for word in words[a:b]}
    if not parts:
        return
    ordinary = set(text.split())
    parts = {word for word in parts if word.lower() not in ordinary}
    for (start, words), (a, b) in zip(runs, found):
        for i, word in enumerate(words):
            value = " ".join(words[a:b]) if i == a < b else word if not a <= i < b and word in parts else ""
            if any(c in _SETS for c in value):
                yield "name", value, start, start + len(value)
            start += len(word) + 1


def entities(text: str) -> list[tuple[str, str, int, int]]:
    """Kind, value, start and end of each entity of a text, in order."""
    found = list(_formed(text))
    edges = [0, *(edge for _, _, start, end in found for edge in (start, end)), len(text)]
    return sorted([*found, *names(text, list(zip(edges[::2], edges[1::2])))], key=lambda entity: entity[2])


def _formed(text: str) -> Iterator[tuple[str, str, int, int]]:
    """The entities that are known by their form or by a keyword.

    What is assigned to a keyword is one value. It is a secret unless all of it
    has another form, and no entity if it has no letter or digit to change.
    """
    lower = text.lower()
    assigned = [m.span("value") for m in _ASSIGNED.finditer(text) if any(c in _SETS for c in m["value"])] if any(word in lower for word in _KEYWORDS) else []
    searched = "@" in text or _DIGIT.search(text) or any(hint in text for hint in _HINTS)
    at = 0
    for start, end in [*assigned, (len(text), len(text))]:
        for m in _ANY.finditer(text, at, start) if searched else ():
            yield _kind(m), m[0], m.start(), m.end()
        if start < end:
            known = _ANY.fullmatch(text, start, end)
            yield _kind(known) if known else "secret", text[start:end], start, end
        at = end


def _values(key: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {(kind, value) for text in batch.column(0) for kind, value, _, _ in entities(text.as_py() or "")}
            rows = [(kind, value, _cipher(key).surrogate(kind, value)) for kind, value in found]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in range(3)], ["kind", "value", "surrogate"])

    return run


def _replace(key: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = batch.column(1).to_pylist(), []
            for row, text in enumerate(texts):
                at, parts, n = 0, [], 0
                for kind, value, start, end in entities(text or ""):
                    parts += [text[at:start], _cipher(key).surrogate(kind, value)]
                    at, n = end, n + 1
                if n:
                    texts[row] = "".join([*parts, text[at:]])
                counts.append(n)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64())], ["doc_id", "text", "n_replaced"])

    return run


def clashes(values: DataFrame) -> DataFrame:
    """Surrogates in ``values(kind, value, surrogate)`` that two values share, or that are the value itself."""
    email = F.when(F.col("kind") == "email", F.concat(F.substring_index("value", "@", 1), F.lit("@"), F.lower(F.substring_index("value", "@", -1)))).otherwise(F.col("value"))
    one = values.withColumn("value", email)
    return one.groupBy("kind", "surrogate").agg(F.min("value").alias("first"), F.max("value").alias("last")).where("first <> last or surrogate = first")


def replace_private(docs: DataFrame, key: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, text, n_replaced``: texts with surrogates for personal data and secrets.

    Found are mail and network addresses, phone, card and identity numbers,
    access keys, passwords and tokens, and names of persons: after a title, or
    two words that begin with a common given name, and later mentions of either
    word. ``key`` decides the surrogates and must be kept secret. Null
    texts stay null; repeated rows are changed alike; other columns are ignored.
    Raises an error if the key is empty, or if two values were to get the same surrogate.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    values = texts.select("text").mapInArrow(_values(key), "kind string, value string, surrogate string")
    bad = clashes(values).select("kind").take(1)
    if bad:
        raise ValueError(f"two values of kind {bad[0][0]} have the same surrogate")
    return texts.mapInArrow(_replace(key), "doc_id long, text string, n_replaced long")
