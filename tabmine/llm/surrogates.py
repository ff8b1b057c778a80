"""Replace personal data by keyed surrogates of the same type and form.

Every surrogate comes from a keyed permutation of all values that share the
original's form: the same number of digits, the same pattern of vowels and
consonants of a script in the same case, names of the same gender.  A permutation
cannot map two values to one, so distinct people stay distinct, and equal values get equal
surrogates in the whole corpus without any table of them.  :func:`collisions` checks
that on the result, by keyed digests of the originals.

Names are found by titles, given names and what stands around them; every other mention of
a found surname in the same text is replaced too.  Words that also serve as plain words are no names
on the strength of a cue alone.  Chinese, Japanese and Arabic names are found by their titles and introductions.
"""

from __future__ import annotations

import re
import secrets
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabmine.sources.tables import load_table

#: Given names by script and gender; a surrogate comes from the same list.
GIVEN_NAMES = (
    ("Alice Anna Carmen Charlotte Claire Elena Emily Emma Eva Hannah Helen Isabel Jane Julia Laura Linda Lucia Maria "
     "Marie Martha Nina Olivia Patricia Sarah Sofia Susan Sylvie Ursula Aisha Ananya Andrea Angela Barbara Beatriz "
     "Birgit Camila Catherine Chiara Christine Deborah Diana Elizabeth Fatima Gabriela Giulia Ingrid Jennifer Jessica "
     "Karen Katherine Khadija Lakshmi Layla Leila Magdalena Margaret Mariam Mei Michelle Monika Nadia Natalia Nicole "
     "Noor Priya Rachel Rebecca Sakura Samantha Sandra Shreya Sunita Teresa Valentina Yasmin Yuki Zainab").split(),
    ("Adam Alexander Carlos Charles Daniel David Edward Felix Francisco George Hans Henri James Jan John Jonas Juan "
     "Karl Luis Martin Michael Oliver Otto Paul Peter Pierre Robert Thomas William Abdul Ahmed Ali Amit Andrew Anthony "
     "Antonio Arjun Benjamin Brian Christopher Diego Dmitri Emmanuel Eric Fernando Giovanni Hassan Hiroshi Hussein "
     "Ibrahim Igor Jorge Joseph Joshua Kenji Kevin Khalid Kwame Lars Marco Matthew Miguel Mohamed Mohammed Muhammad "
     "Nicholas Omar Pablo Pedro Rahul Rajesh Ravi Richard Samuel Sanjay Stefan Steven Sven Takashi Wei Yusuf").split(),
    "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    "Александр Алексей Андрей Дмитрий Иван Михаил Николай Павел Сергей Юрий".split(),
)
_TITLES = r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Mlle|Sra|Señor|Señora)\b\.?"
_GIVEN = "|".join(n for names in GIVEN_NAMES for n in names)
_CAPITALISED = r"[^\W\d_a-zà-öø-ÿа-я][^\W\d_]++"
#: Capitalised words that a cue can stand next to without naming a person.
_PLAIN_WORDS = frozenset((
    "A An The This That These Those It He She We You They I My Your His Her Our Their If In On At As And But Or So No Not "
    "When While What Who Where Why How All Some Any Each Every Both One Two Three "
    "January February March April May June July August September October November December Jan Feb Mar Apr Jun Jul Aug Sep "
    "Sept Oct Nov Dec Monday Tuesday Wednesday Thursday Friday Saturday Sunday "
    "President Minister Prime Chancellor Governor Mayor Senator Secretary Chairman Director Manager Officer Chief Judge "
    "General Captain Colonel Sergeant Professor Doctor King Queen Prince Princess Pope Bishop Ambassador Coach Editor "
    "Hiring Customer Customers Sir Madam Sirs Team Support Service Sales Office Department Company Committee Council Court "
    "Police Government Ministry University School Bank Board Members Member Friends Friend Colleagues Colleague Reader "
    "Readers Students Student Parents Everyone All Human Resources Contact Email Phone Call Best Kind Warm Dear").split())

#: Letters that replace each other; everything else in a value stays.
_ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "áéíóúàèìòùäëïöüâêîôû",
              "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЫЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ", "ÁÉÍÓÚÀÈÌÒÙÄËÏÖÜÂÊÎÔÛ", "çñßšžćčłńřý", "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
              *("".join(map(chr, range(first, last + 1))) for first, last in (
                  (0x3042, 0x3093), (0x30A2, 0x30F3), (0x4E00, 0x9FA5), (0xAC00, 0xD7A3))))  # kana, Han, Hangul
#: Each letter's alphabet, by number, and its place there.
_PLACE = {c: (i, at) for i, alphabet in enumerate(_ALPHABETS) for at, c in enumerate(alphabet)}

_DOMAIN = re.compile(r"[\w-]++(?:\.[\w-]++)+")
_ADDRESS = re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)")
_CARD = re.compile(r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)")
_PHONE = re.compile(r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<!\w)\+\d{8,15}(?!\d)")
_SOCIAL = re.compile(r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)")
_NAME = re.compile(rf"(?=[A-ZА-Я])\b(?:{_TITLES} (?P<titled>{_CAPITALISED}(?: {_CAPITALISED})?)|(?P<full>(?:{_GIVEN}) {_CAPITALISED})|(?<!\d )(?<!\d\. )(?P<given>{_GIVEN})\b(?! \d))")
#: Two or three capitalised words that an introduction, a contact or a verb of speech marks as a name.
_WHOLE = rf"{_CAPITALISED}(?: {_CAPITALISED}){{1,2}}"
_CUED = re.compile(rf"(?:\b(?:[Mm]y name is|[Nn]ame:|I am|I'm|From:|Dear|[Rr]egards,|[Ss]incerely,)\s+(?P<after>{_WHOLE})"
                   rf"|(?=[A-ZА-Я])\b(?P<before>{_WHOLE})(?=,? ?[<(]?(?:[\w.+-]+@\w|\+\d)| (?:said|says|wrote|writes|asked|replied|told)\b))")
_WORD = re.compile(rf"\b{_CAPITALISED}\b")
#: Names in scripts without capital letters, by the titles and introductions around them.
_UNCASED = re.compile(
    r"(?:我叫|我是|姓名[:：]|私は|名前は)\s*(?P<introduced>[\u4e00-\u9fa5]{2,4}?)(?=[。，、,.\s]|です|と申|$)"
    r"|(?P<titled>(?:(?<=^)|(?<=[\s。，、「：]))[\u4e00-\u9fa5]{1,4}?)(?=先生|女士|小姐|教授|医生|さん|様|氏)"
    r"|(?:السيدة|السيد|الدكتورة|الدكتور|الأستاذ|اسمي) (?P<arabic>[\u0621-\u064a]{2,}+(?: [\u0621-\u064a]{2,}+)?)")
_HAS_UNCASED = re.compile(r"[\u0621-\u064a\u4e00-\u9fa5]")
_HAS_DIGIT = re.compile(r"\d[^a-z]{5}")


class Entity(NamedTuple):
    """A find in a text by code points."""

    kind: str
    start: int
    end: int


def permuted(value: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of 0 to ``size - 1``, or its inverse: a balanced Feistel network, repeated while outside."""
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        if back:
            left, right = right, left
        for turn in range(5, -1, -1) if back else range(6):
            digest = blake2b(b"%d:%d" % (turn, right), digest_size=16, key=key).digest()
            left, right = right, left ^ int.from_bytes(digest, "big") & mask
        if back:
            left, right = right, left
        value = left << half | right
        if value < size:
            return value


def moved(value: int, size: int, key: bytes) -> int:
    """The next number in a keyed circle of all of them, so never the same one if there are two."""
    return permuted((permuted(value, size, key) + 1) % size, size, key, back=True)


def _same_form(value: str, key: bytes, fixed: int = 0) -> str:
    """Replace all letters and digits from position ``fixed`` on, each within its alphabet; one at least changes."""
    places = [(i, *_PLACE[c]) for i, c in enumerate(value) if i >= fixed and c in _PLACE]
    number, size = 0, 1
    for _, alphabet, at in places:
        number, size = number * len(_ALPHABETS[alphabet]) + at, size * len(_ALPHABETS[alphabet])
    if size == 1:
        return value
    form = "".join(str(alphabet) for _, alphabet, _ in places).encode()
    number, out = moved(number, size, blake2b(form, digest_size=16, key=key).digest()), list(value)
    for i, alphabet, _ in reversed(places):
        number, at = divmod(number, len(_ALPHABETS[alphabet]))
        out[i] = _ALPHABETS[alphabet][at]
    return "".join(out)


@lru_cache(maxsize=8)
def _name_cycle(key: bytes) -> dict[str, str]:
    """Each given name's surrogate: the next in a keyed circle of its list, so never itself."""
    found = {}
    for names in GIVEN_NAMES:
        circle = sorted(names, key=lambda n: blake2b(n.encode(), key=key).digest())
        found |= dict(zip(circle, circle[1:] + circle[:1]))
    return found


def _other_name(part: str, key: bytes, given: dict[str, str]) -> str:
    """A surrogate that is no listed given name, as those stand for each other."""
    part = _same_form(part, key)
    while part in given:
        part = _same_form(part, key)
    return part


def _luhn(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The value's replacement; a card number keeps whether its check digit is right."""
    key = blake2b(kind.encode(), digest_size=32, key=key).digest()
    if kind == "name":
        names = _name_cycle(key)
        return " ".join(names.get(part) or _other_name(part, key, names) for part in value.split(" "))
    if kind == "email":
        local, domain = value.rsplit(".", 1)
        return f"{_same_form(local, key)}.{domain}"
    if kind == "address":
        number = moved(int.from_bytes(bytes(map(int, value.split("."))), "big"), 1 << 32, key)
        return ".".join(map(str, number.to_bytes(4, "big")))
    if kind == "card":
        right = _luhn(re.sub(r"\D", "", value)) == 0
        while True:
            value = _same_form(value, key)
            if (_luhn(re.sub(r"\D", "", value)) == 0) == right:
                return value
    country = re.match(r"\+\d{1,3}(?=[ .(-])", value)
    return _same_form(value, key, country.end() if country else 0)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Places of addresses, read outwards from each ``@``."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and (text[start - 1].isalnum() or text[start - 1] in "_.+-"):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        end = domain.end() if domain else at + 1
        if domain:
            yield start, end
        at = text.find("@", end)


def _cued_names(text: str) -> Iterator[tuple[int, int]]:
    """Capitalised words that stand where a name does, unless one of them is a plain word."""
    for m in _CUED.finditer(text):
        if _PLAIN_WORDS.isdisjoint(m[m.lastgroup].split(" ")):
            yield m.span(m.lastgroup)


def find_entities(text: str) -> list[Entity]:
    """Personal data in a text, without overlaps: the earliest find wins, then the order of kinds here."""
    found = [Entity("email", *span) for span in _emails(text)]
    if _HAS_DIGIT.search(text):
        for kind, pattern in (("address", _ADDRESS), ("social", _SOCIAL), ("card", _CARD), ("phone", _PHONE)):
            found += [Entity(kind, *m.span()) for m in pattern.finditer(text)]
    found += [Entity("name", *m.span(m.lastgroup)) for m in _NAME.finditer(text)]
    found += [Entity("name", *span) for span in _cued_names(text)]
    if _HAS_UNCASED.search(text):
        found += [Entity("name", *m.span(m.lastgroup)) for m in _UNCASED.finditer(text)]
    kept = _apart(found)
    surnames = {text[e.start:e.end].split(" ")[-1] for e in kept if e.kind == "name"} - _PLAIN_WORDS
    if surnames:
        starts = [e.start for e in kept]
        for m in _WORD.finditer(text):
            if m[0] in surnames:
                i = bisect_left(starts, m.end())
                if not i or kept[i - 1].end <= m.start():
                    found.append(Entity("name", *m.span()))
        kept = _apart(found)
    return kept


def _apart(found: list[Entity]) -> list[Entity]:
    """The finds by start, without those that begin inside an earlier one."""
    kept: list[Entity] = []
    for entity in sorted(found, key=lambda e: e.start):
        if not kept or entity.start >= kept[-1].end:
            kept.append(entity)
    return kept


def replace_entities(docs: DataFrame, key: bytes, text: str = "text", entities: str = "entities") -> DataFrame:
    """Replace personal data in a text column, in place, and list the surrogates.

    ``entities`` (a new column) holds ``kind, start, surrogate, original`` for each, with ``start`` in the
    new text and ``original`` as a keyed digest.  All other columns stay.  Null texts stay null and have none.  ``key`` has 1 to
    64 bytes; whoever has it can tell which surrogate belongs to a known value.
    """
    at = docs.columns.index(text)
    item = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                         T.StructField("surrogate", T.StringType()), T.StructField("original", T.StringType())])
    schema = T.StructType([*docs.schema.fields, T.StructField(entities, T.ArrayType(item))])

    def changed(value: str | None) -> tuple[str | None, list[dict]]:
        out, listed, end, length = [], [], 0, 0
        for entity in find_entities(value) if value else ():
            old = value[entity.start:entity.end]
            new = surrogate(entity.kind, old, key)
            out += [value[end:entity.start], new]
            length += entity.start - end
            listed.append({"kind": entity.kind, "start": length, "surrogate": new,
                           "original": blake2b(old.encode(), digest_size=16, key=key).hexdigest()})
            length, end = length + len(new), entity.end
        return ("".join([*out, value[end:]]) if listed else value), listed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("surrogate", pa.string()),
                                   ("original", pa.string())]))
        for whole in batches:
            for start in range(0, whole.num_rows, 1024):
                batch = whole.slice(start, 1024)
                texts, listed = zip(*map(changed, batch.column(at).to_pylist()))
                columns = [pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(batch.columns)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(listed, kind)], names=schema.names)

    return docs.mapInArrow(run, schema)


def collisions(pairs: DataFrame) -> DataFrame:
    """Surrogates that stand for several originals, from ``kind, original, surrogate`` rows."""
    return (pairs.select("kind", "original", "surrogate").distinct().groupBy("kind", "surrogate")
            .agg(F.count("*").alias("originals")).where("originals > 1"))


def document_surrogates(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """All documents with surrogates for personal data, and how many each has.

    Without a key a random one is made and forgotten, so nobody can restore the originals; pass one
    to get the same surrogates in another run.  Raises ``ValueError`` if a surrogate stands for several originals.
    """
    docs = replace_entities(load_table(spark, data_dir, "documents").select("doc_id", "text"),
                            key or secrets.token_bytes(32))
    if collisions(docs.select(F.explode("entities").alias("e")).select("e.*")).limit(1).count():
        raise ValueError("a surrogate stands for several originals")
    entities = F.transform("entities", lambda e: e.dropFields("original")).alias("entities")
    return docs.select("doc_id", "text", F.size("entities").cast("long").alias("n_entities"), entities)
