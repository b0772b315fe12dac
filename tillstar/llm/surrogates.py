"""Replacing personal data with keyed surrogates that look alike.

Detected entities are e-mail addresses, phone, card, bank account and social-security
numbers, IP addresses, secrets, and names that stand after a title somewhere in the
text.  A surrogate keeps type, length, punctuation, case and script; a name keeps its
title and the last letter of each part, which carry the gender.  Each part of a name
has its own surrogate, so a first or last name alone still points to the same person.  One value gets one surrogate in all documents, however it is
punctuated or cased, so texts still agree on who is who.

The letters or digits of an entity are permuted as one number by a keyed Feistel
network, so two values do not share a surrogate.  A check over all entities of the
corpus confirms that, and takes the next key where it does not hold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.blocks import NULL_ID

TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Señor Señora Sr Sra Don Doña".split()
_NAME = r"[^\W\d_]+(?:['’-][^\W\d_]+)*"
#: What names a secret before it, as in ``api_key: "..."``.
LABEL = r"(?i:(?<![A-Za-z])(?:api[_-]?key|access[_-]?key|secret(?:[_-]?key)?|token|password|passwd|pwd)[\"']?\s{0,3}[:=]\s{0,3}[\"']?)"
#: An entity starts with a letter only where a word does; saying so first saves most of the time.
ENTITY = re.compile(r"(?:(?<![^\W\d_])|(?=[\d+(]))(?:" + "|".join([
    r"(?P<email>(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]*\w)+)",
    r"(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))",
    r"(?P<ipv6>(?<![\w:])(?=[A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:]))",
    r"(?P<iban>(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w))",
    r"(?P<social>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))",
    r"(?P<phone>\+\d{1,3}[ (.-]{1,2}\d[\d ().-]{5,16}\d(?!\d)|(?<!\w)\(\d{2,5}\) ?\d{3,4}[ .-]?\d{3,5}(?!\w)|(?<![\w.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-]))",
    rf"(?P<labelled>{LABEL}(?=[A-Za-z]*(?:\d|[^\s\w\"',;]\w))[^\s\"',;]{{8,}})",
    r"(?P<secret>(?<![0-9A-Za-z])(?=[A-Za-z]*\d)[0-9A-Fa-f]{32,}(?![0-9A-Za-z])|(?i:(?<=token = \")|(?<=token=)|(?<=password=))[\w/+-]{12,})",
    r"(?P<card>(?<![\w.])\d(?:[ -]?\d){12,18}(?!\w))",
    rf"(?P<name>(?<!\w)(?:{'|'.join(TITLES)})\.? (?=[^\W\d_a-zà-ÿ]){_NAME}(?: (?=[^\W\d_a-zà-ÿ]){_NAME}){{0,2}})",
]) + ")")
_ENTITY_OR_WORD = re.compile(rf"{ENTITY.pattern}|[^\W\d_]+")
ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþßœ",
             "абвгдежзийклмнопрстуфхцчшщъыьэюя", "αβγδεζηθικλμνξοπρστυφχψω", "".join(map(chr, range(0x4E00, 0x9FA6)))]
PLACE = {c: (kind, i) for kind, letters in enumerate(ALPHABETS) for i, c in enumerate(letters)}
HEX = "0123456789abcdef"


def permuted(digits: list[int], base: int, key: bytes) -> list[int]:
    """A keyed permutation of all numbers with as many digits in this base."""
    half = len(digits) // 2
    sizes = base**half, base ** (len(digits) - half)
    number = 0
    for digit in digits:
        number = number * base + digit
    parts = list(divmod(number, sizes[1]))
    for turn in range(8):
        own = turn % 2
        seed = blake2b(f"{base} {len(digits)} {turn} {parts[1 - own]}".encode(), key=key, digest_size=64).digest()
        parts[own] = (parts[own] + int.from_bytes(seed * (len(digits) // 60 + 1), "big")) % sizes[own]
    number, out = parts[0] * sizes[1] + parts[1], []
    for _ in digits:
        number, digit = divmod(number, base)
        out.append(digit)
    return out[::-1]


def _letters(text: str, fixed: set[int], key: bytes, alphabets=PLACE, names=ALPHABETS) -> str:
    """Permute the letters of each alphabet among themselves; other characters and ``fixed`` places stay."""
    out, places = list(text), {}
    for i, c in enumerate(text):
        if i not in fixed and c.lower() in alphabets:
            places.setdefault(alphabets[c.lower()][0], []).append(i)
    for kind, own in places.items():
        letters = names[kind]
        for i, value in zip(own, permuted([alphabets[text[i].lower()][1] for i in own], len(letters), key)):
            new = letters[value]
            out[i] = new.upper() if text[i].isupper() and len(new.upper()) == 1 else new
    return "".join(out)


def _checksum(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _account(value: str, key: bytes) -> str:
    """A bank account number of the same country; right check digits stay right."""
    def rest(number: str) -> int:
        plain = number.replace(" ", "")
        return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97

    new = _letters(value, set(range(4)), key)
    return f"{new[:2]}{98 - rest(new[:2] + '00' + new[4:]):02}{new[4:]}" if rest(value) == 1 else new


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The replacement of one entity."""
    if kind == "labelled":
        at = re.match(LABEL, value).end()
        return value[:at] + surrogate("secret", value[at:], key)
    key = blake2b(kind.encode(), key=key, digest_size=32).digest()
    if kind == "ip":
        return ".".join(map(str, permuted([int(x) for x in value.split(".")], 256, key)))
    if kind == "iban":
        return _account(value, key)
    if kind == "ipv6" or kind == "secret" and all(c in HEX for c in value.lower()):
        return _letters(value, set(), key, {c: (0, i) for i, c in enumerate(HEX)}, [HEX])
    if kind == "phone":  # the country code stays
        return _letters(value, set(range(re.match(r"(\+\d+)?", value).end())), key)
    if kind == "email":  # so does the last part of the domain
        return _letters(value, set(range(value.rindex("."), len(value))), key)
    if kind == "name":
        title = re.match(r"\w+\.? ", value).end()
        return value[:title] + re.sub(r"[^\W\d_]+", lambda m: _letters(m[0], {len(m[0]) - 1} - {0}, key), value[title:])
    if kind == "card":  # numbers with a right check digit go to such numbers, and others to others
        right, new = _checksum(re.sub(r"\D", "", value)), _letters(value, set(), key)
        while _checksum(re.sub(r"\D", "", new)) != right:
            new = _letters(new, set(), key)
        return new
    return _letters(value, set(), key)


def replaced(text: str, key: bytes) -> tuple[str, int]:
    """The text with surrogates, and how many.  Parts of titled names are replaced wherever they stand."""
    known, found = {}, list(ENTITY.finditer(text))
    for m in found:
        if m.lastgroup == "name":
            parts = (re.findall(r"[^\W\d_]+", own)[1:] for own in (m[0], surrogate("name", m[0], key)))
            known |= {old: new for old, new in zip(*parts) if len(old) > 2}

    if known:
        found = [m for m in _ENTITY_OR_WORD.finditer(text) if m.lastgroup or m[0] in known]
    out, at = [], 0
    for m in found:
        out += text[at:m.start()], surrogate(m.lastgroup, m[0], key) if m.lastgroup else known[m[0]]
        at = m.end()
    return "".join([*out, text[at:]]), len(found)


def _identity(kind: str, value: str) -> str:
    if kind == "labelled":
        return value[re.match(LABEL, value).end():].lower()
    return value.lower() if kind in ("email", "name", "secret", "iban", "ipv6") else re.sub(r"[^\d.]" if kind == "ip" else r"\D", "", value)


def _entities(key: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {(m.lastgroup, _identity(m.lastgroup, m[0]), _identity(m.lastgroup, surrogate(m.lastgroup, m[0], key)))
                    for text in batch.column("text").to_pylist() for m in ENTITY.finditer(text)}
            yield pa.record_batch([pa.array(c, pa.string()) for c in (zip(*rows) if rows else [[]] * 3)], ["kind", "value", "surrogate"])
    return run


def _replace(key: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text in batch.column("text").to_pylist():
                text, found = replaced(text, key)
                texts.append(text)
                counts.append(found)
            yield pa.record_batch([batch.column("id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64())], ["id", "text", "n_replaced"])
    return run


def with_surrogates(documents: DataFrame, key: bytes) -> DataFrame:
    """``doc_id, text, n_replaced`` of every row, with personal data replaced.

    ``key`` is a secret of 16 to 60 bytes; with it the surrogates of a later run
    agree with those of this one.  A null text becomes an empty one; repeated
    rows get a row each; other columns do not matter.
    """
    rows = documents.select(F.coalesce("doc_id", F.lit(NULL_ID)).cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    for turn in range(16):
        own = key + bytes([turn])
        entities = rows.select("text").mapInArrow(_entities(own), "kind string, value string, surrogate string").distinct()
        if entities.groupBy("kind", "surrogate").count().where("count > 1").isEmpty():
            return rows.mapInArrow(_replace(own), "id long, text string, n_replaced long") \
                .select(F.nullif("id", F.lit(NULL_ID)).alias("doc_id"), "text", "n_replaced")
    raise RuntimeError("no key keeps all entities apart")
