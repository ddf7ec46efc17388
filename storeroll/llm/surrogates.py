"""Keyed surrogates for personal data in texts.

A surrogate is the next value on a secret cycle through all values of the
same form: as many letters and digits of the same kinds at the same places,
the same check-digit state, the same list of given names. A cycle gives
every value exactly one successor and no value itself, so distinct values
keep distinct surrogates and one value gets the same surrogate in every
document, without any table of what was met. Values that would not pass for
the original's type are stepped over, which keeps this one to one.
"""

from __future__ import annotations

import hashlib
import math
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from storeroll.llm.given_names import GIVEN_NAMES
from storeroll.llm.text import slices

ROUNDS = 24

#: Letters that may stand for each other, so that a word stays in its script and can be spoken.
ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëìíîïòóôöùúûü",
    "аеиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
    "אבגדהוזחטיכלמנסעפצקרשת",
    "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
    "कखगघचछजझटठडढणतथदधनपफबभमयरलवशषसह",
)
_PLACE = {char: (alphabet, i) for alphabet in ALPHABETS for i, char in enumerate(alphabet)}

_NAME_LIST = {name.lower(): (names, i) for names in GIVEN_NAMES for i, name in enumerate(names)}


def _lower(char: str) -> str:
    """The small letter of a capital, if upper case leads back to that capital."""
    small = char.lower()
    return small if len(small) == 1 and small.upper() == char else char


@cache
def _other_places() -> dict[str, tuple[str, int]]:
    """Alphabets for all letters and digits that ALPHABETS lacks, from their script and kind.

    Letters that are the only ones of their kind stand for each other.
    """
    groups = defaultdict(list)
    for char in regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(128, sys.maxunicode + 1)))):
        if char not in _PLACE and _lower(char) == char:
            script = unicodedata.name(char, "").split(" ")[0].split("-")[0]
            block = ord(char) >> (16 if script in ("CJK", "HANGUL") else 8)
            cased = len(char.upper()) == 1 and _lower(char.upper()) == char != char.upper()
            groups[script, block, unicodedata.category(char), cased].append(char)
    alphabets = ["".join(group) for group in groups.values() if len(group) > 1]
    alphabets.append("".join(group[0] for group in groups.values() if len(group) == 1))
    return {char: (alphabet, i) for alphabet in alphabets for i, char in enumerate(alphabet)}


def _place(char: str) -> tuple[str, int] | None:
    """The alphabet of a letter or digit and its place there; None for other characters."""
    return _PLACE.get(char) or (None if char.isascii() else _other_places().get(char))


TITLES = r"Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Señor|Señora|Sr|Sra|Monsieur|Madame|Mme|Господин|Госпожа"
#: Small words inside family names; they stay as they are.
PARTICLES = ("van", "von", "der", "den", "de", "del", "della", "di", "da", "dos", "du", "la", "le", "el", "al", "bin", "ibn", "ter", "ten", "zu")
#: The most common Chinese family names.
HAN_FAMILIES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗郑梁谢宋唐许韩冯邓曹彭曾肖田董潘袁蔡蒋余于杜叶程魏苏吕丁任卢姚沈钟姜崔谭陆范汪廖石金韦贾夏付方邹熊白孟秦邱侯江尹薛闫段雷龙黎史陶贺毛郝顾龚邵万覃武钱戴严莫孔向常汤"
_NAME = r"\p{Lu}[\p{L}\p{M}]*(?:['’-][\p{L}\p{M}]+)*"
_FAMILY = rf"(?:(?:{'|'.join(PARTICLES)})\s+){{0,3}}{_NAME}"
_HEX = r"[0-9A-Fa-f]{1,4}"
_GIVEN = [form for names in GIVEN_NAMES for name in names for form in (name, name.upper())]
ENTITY = regex.compile(
    r"(?P<email>[\p{L}\p{M}\p{N}._%+-]+@[\p{L}\p{M}\p{N}-]+(?:\.[\p{L}\p{M}\p{N}-]+)+)"
    rf"|(?<![\w:])(?P<long_address>(?:{_HEX}:){{7}}{_HEX}|(?=[\dA-Fa-f:]*\d)(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![\w:])"
    r"|(?<![\w.])(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?![\w.]*\d)"
    r"|(?<!\w)(?P<account>[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?)(?!\w)"
    r"|(?<![\w+])(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4})(?!\w)"
    r"|(?<!\w)(?P<number>\d{3}-\d{2}-\d{4}|\d(?:[ -]?\d){12,18})(?!\w)"
    rf"|(?<!\p{{Han}})(?P<han>[{HAN_FAMILIES}]\p{{Han}}{{1,2}})(?=先生|女士|小姐|教授|医生|\P{{Han}}|$)"
    rf"|(?<!\w)(?:{TITLES})\.?\s+(?P<titled>{_FAMILY}(?: {_FAMILY}){{0,2}})"
    rf"|(?<!\w)(?=\p{{Lu}})(?P<named>\L<given>(?:-{_NAME})?(?:\s+(?:\L<given>|\p{{Lu}}\.)(?=\s+\p{{Lu}}))*\s+{_FAMILY})",
    given=_GIVEN,
)
#: The values of each part of a network address, by the number of its digits.
OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
#: What a text must contain to hold any entity; a cheap test before the search.
HINT = rf"@|\d[\d() .-]{{5,}}\d|[0-9A-Fa-f]:[0-9A-Fa-f:]+:|[A-Z]{{2}}\d\d ?[A-Z\d]|[{HAN_FAMILIES}]|(?:{TITLES})\.?\s|(?:{'|'.join(_GIVEN)})[\s-]"


def _luhn(value: str) -> bool:
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def account_rest(text: str) -> int:
    """What the check digits of an international account number are chosen by: 1 for a valid one."""
    plain = text.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in plain[4:] + plain[:4])) % 97


class Surrogates:
    """Surrogates under one secret key."""

    def __init__(self, key: bytes):
        self._key = hashlib.blake2b(key, digest_size=32).digest()
        self.word = lru_cache(100_000)(self._word)

    def _number(self, *parts: object) -> int:
        text = "\x1f".join(map(str, parts)).encode()
        return int.from_bytes(hashlib.blake2b(text, key=self._key).digest(), "big")

    def _permute(self, number: int, size: int, form: str, rounds: Iterable[int]) -> int:
        """Swap pairs of numbers that mirror each other at a keyed point; undone by the reverse rounds."""
        for r in rounds:
            partner = (self._number("point", form, r, size) - number) % size
            if self._number("swap", form, r, max(number, partner)) & 1:
                number = partner
        return number

    def _next(self, number: int, size: int, form: str) -> int:
        place = (self._permute(number, size, form, range(ROUNDS)) + 1) % size
        return self._permute(place, size, form, reversed(range(ROUNDS)))

    def value(self, kind: str, text: str, fits: Callable[[str], bool] = lambda _: True) -> str:
        """The surrogate of ``text`` among the values of its form for which ``fits`` holds.

        Upper and lower case give the same surrogate, written like the original.
        """
        lower = text.lower() if text.isascii() else "".join(map(_lower, text))
        places = [_place(char) for char in lower]
        form = kind + "\x1e" + "".join(char if place is None else place[0][0] for char, place in zip(lower, places, strict=True))
        size, number = 1, 0
        for place in places:
            if place:
                number = number * len(place[0]) + place[1]
                size *= len(place[0])
        start = number
        while True:
            number = self._next(number, size, form)
            rest, chars = number, []
            for char, place in zip(reversed(lower), reversed(places), strict=True):
                if place:
                    rest, i = divmod(rest, len(place[0]))
                    char = place[0][i]
                chars.append(char)
            found = "".join(new if old == small else new.upper() for new, old, small in zip(reversed(chars), text, lower, strict=True))
            if number == start or fits(found):
                return found

    def _word(self, name: str) -> str:
        """A part of a person's name: from the same list of given names, or a word of the same form."""
        if name.lower() in _NAME_LIST:
            names, i = _NAME_LIST[name.lower()]
            found = names[self._next(i, len(names), names[0])]
            return found.upper() if name.isupper() else found
        return self.value("name", name[:-1], lambda x: (x + name[-1]).lower() not in _NAME_LIST) + name[-1]

    def _address(self, text: str) -> str:
        """An address whose parts have as many digits; other groups of digits become such groups, never an address."""
        is_address = lambda x: all(part == str(int(part)) and int(part) < 256 for part in x.split("."))
        if not is_address(text):
            return self.value("address", text, lambda x: not is_address(x))
        values = [OCTETS[len(part)] for part in text.split(".")]
        number = 0
        for part, choice in zip(text.split("."), values, strict=True):
            number = number * len(choice) + choice.index(int(part))
        number = self._next(number, math.prod(map(len, values)), "address" + "".join(str(len(part)) for part in text.split(".")))
        parts = []
        for choice in reversed(values):
            number, i = divmod(number, len(choice))
            parts.append(str(choice[i]))
        return ".".join(reversed(parts))

    def of(self, kind: str, text: str) -> str:
        if kind == "email":
            local, _, domain = text.rpartition("@")
            domain, dot, top = domain.rpartition(".")
            return f"{self.value('local', local)}@{self.value('domain', domain)}{dot}{top}"
        if kind == "address":
            return self._address(text)
        if kind == "long_address":
            digits = text.replace(":", "")
            number = self._next(int(digits, 16), 16 ** len(digits), f"long address {len(digits)}")
            new = iter(f"{number:0{len(digits)}{'X' if text.isupper() else 'x'}}")
            return "".join(char if char == ":" else next(new) for char in text)
        if kind == "account":
            return text[:2] + self.value(f"account {text[:2]}", text[2:], lambda x: account_rest(text[:2] + x) == account_rest(text))
        if kind == "phone" and text[0] == "+":
            country = regex.match(r"\+\d{1,3}(?=\D)|\+\d", text)[0]
            return country + self.value(f"phone {country}", text[len(country) :])
        if kind == "number":
            return self.value(kind, text, lambda x: _luhn(x) == _luhn(text))
        if kind in ("titled", "named"):
            return regex.sub(r"\p{L}+", lambda m: m[0] if m[0] in PARTICLES else self.word(m[0]), text)
        return self.value(kind, text)

    def replace(self, text: str) -> tuple[str, int]:
        """The text with surrogates, and how many places were replaced.

        Words of a name found in the text are also replaced where they stand alone.
        """
        matches = list(ENTITY.finditer(text))
        named = [match[match.lastgroup] for match in matches if match.lastgroup in ("titled", "named")]
        names = {part for name in named for part in regex.findall(r"\p{L}{3,}", name)} - set(PARTICLES)
        alone = regex.compile(rf"(?<!\w)(?:{'|'.join(sorted(names, key=lambda x: (-len(x), x)))})(?!\w)") if names else None
        parts, ends, n = [], 0, len(matches)
        for match in [*matches, None]:
            between = text[ends : match.start(match.lastgroup) if match else None]
            if alone:
                between, more = alone.subn(lambda found: self.word(found[0]), between)
                n += more
            parts.append(between)
            if match:
                parts.append(self.of(match.lastgroup, match[match.lastgroup]))
                ends = match.end()
        return "".join(parts), n


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, text, n_replaced), with surrogates for personal data.

    Replaced are e-mail and network addresses, phone numbers, long numbers
    such as those of cards and accounts, and names of persons after a title,
    with a common given name, or with a common Chinese family name where other
    characters set them off. Everything else stays as it is. The same ``key`` gives
    the same surrogates in every run and document.

    A null text stays null with 0 replacements. Repeated rows are treated
    alike; other columns are ignored.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for batch in slices(batches):
            texts = batch.column("text")
            changed, counts = texts.to_pylist(), [0] * len(texts)
            for i in pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, HINT), False)).to_pylist():
                changed[i], counts[i] = surrogates.replace(changed[i])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(changed, pa.string()), pa.array(counts, pa.int64())],
                ["doc_id", "text", "n_replaced"],
            )

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id bigint, text string, n_replaced bigint")


def documents_without_personal_data(spark: SparkSession, sf_dir: str, key: bytes = b"storeroll") -> DataFrame:
    """All documents with surrogates for personal data; give a secret ``key`` for texts that are published."""
    return replace_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"), key)
