"""Find licence notices in texts by comparing stretches of words with templates.

A stretch and a template are compared by the Dice coefficient of their sets of word pairs,
after case, punctuation and line breaks are taken away. Every window as long as a template
is a stretch, so notices inside longer lines and notices over several lines are found, and
so is every line, which may be shorter or longer than the template. Most texts lack the
words that a match must have and are never compared.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.common import column
from starwright.llm.license_texts import NOTICES

LEAST_DICE = 0.8
SHORT = 3
# Control characters but line ends, spaces and punctuation of the ASCII, Latin-1 and general punctuation blocks.
PUNCTUATION = r"[\x00-\x09\x0B-\x2F\x3A-\x40\x5B-\x60\x7B-\xBF\u2000-\u206F]+"


def _lines(text: Column) -> Column:
    """Normalised lines: lower case, without punctuation, one space between words."""
    return F.split(F.regexp_replace(F.lower(text), PUNCTUATION, " "), "\n")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _notice_words(notice: str) -> list[str]:
    """The words of a notice, which is plain English text."""
    return "".join(c.lower() if c.isalnum() else " " for c in notice).split()


def _within(part: str, word: str) -> bool:
    """Whether a search for ``part`` finds ``word``. Short words are only sought as whole words, since most texts have their letters."""
    return part == word or len(part) > SHORT and part in word


def _has(text: Column, word: str) -> Column:
    found = F.contains(text, F.lit(word))
    return found if len(word) > SHORT else found & text.rlike(f"(?<![a-z0-9]){word}(?![a-z0-9])")


def _telling_words(templates: list[list[str]], least: float) -> list[str]:
    """Words of which any matching text has at least one.

    A match shares so many of a template's pairs that it has one of the longest words, the
    rarest as a rule, once the pairs without them are too few. Words that a search for
    another one finds are left out.
    """
    chosen = set()
    for pairs in templates:
        needed, left = math.ceil(len(pairs) * least / (2 - least) - 1e-9), [p.split() for p in pairs]
        left = [p for p in left if not any(_within(c, w) for c in chosen for w in p)]
        while len(left) >= needed:
            word = max((w for p in left for w in p), key=lambda w: (len(w), w))
            chosen.add(word)
            left = [p for p in left if not any(_within(c, w) for c in chosen for w in p)]
    return sorted(w for w in chosen if not any(c != w and _within(c, w) for c in chosen))


def _separate(matches: Column) -> Column:
    """The closest matches that do not overlap, in order of the text. Of equally close ones the longest comes first."""
    kind = "array<struct<dice:double,length:int,license:string,start:int,line:int>>"
    apart = lambda m, k: (m["start"] > k["start"] + k["length"]) | (k["start"] > m["start"] + m["length"])
    kept = F.aggregate(F.sort_array(matches, asc=False), F.array().cast(kind),
                       lambda kept, m: F.when(F.forall(kept, lambda k: apart(m, k)), F.concat(kept, F.array(m))).otherwise(kept))
    return F.transform(F.array_sort(F.transform(kept, lambda m: F.struct(m["start"], m["line"], m["license"], m["dice"]))),
                       lambda m: F.struct(m["line"].alias("line"), m["license"].alias("license"), m["dice"].alias("dice")))


def find_notices(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, least: float = LEAST_DICE) -> DataFrame:
    """``docs`` with ``license_lines``: per notice the line it starts on (from 0), the closest licence and the Dice coefficient.

    Every text is considered as a whole; null and empty texts have no notice. Of matches
    that overlap the closest is given, of equally close ones the longest, then the last by
    name. A column named ``license_lines`` in the input is replaced.
    """
    named = [(name, _notice_words(notice)) for name, texts in sorted(notices.items()) for notice in texts]
    named = [(name, len(words) - 1, sorted({f"{a} {b}" for a, b in zip(words, words[1:])})) for name, words in named]
    # A set of n pairs reaches the threshold with one of m pairs only if n, and what they share, is at least this share of m.
    low, high = least / (2 - least), (2 - least) / least
    fewest = min((math.ceil(len(pairs) * low - 1e-9) for _, _, pairs in named), default=1)
    listed = lambda pairs: F.split(F.lit(",".join(pairs)), ",")
    templates = F.array(*[F.struct(
        F.lit(name).alias("name"), F.lit(length).alias("length"), F.lit(math.ceil(len(pairs) * low - 1e-9)).alias("needed"),
        listed(pairs).alias("pairs")) for name, length, pairs in named])

    def matches(words: Column, pairs: Column, lines: Column, template: Column) -> Column:
        """All stretches close to one template. A window may as well start at a pair that it shares."""
        def windows(shared: Column) -> Column:
            full = F.filter(shared, lambda s, i: F.coalesce(F.get(shared, i + template["needed"] - 1) - s < template["length"], F.lit(False)))
            return F.transform(full, lambda s: F.struct(s.alias("start"), template["length"].alias("length")))

        def scored(x: Column) -> Column:
            return _let(F.slice(pairs, x["start"] + 1, x["length"]), lambda own: F.struct(
                (2 * F.size(F.array_intersect(own, template["pairs"])) / (F.size(F.array_distinct(own)) + F.size(template["pairs"]))).alias("dice"),
                F.size(own).alias("length"), template["name"].alias("license"), x["start"].alias("start"), F.get(words, x["start"])["line"].alias("line")))

        places = F.filter(F.transform(pairs, lambda p, i: F.when(F.array_contains(template["pairs"], p), i)), lambda i: i.isNotNull())
        whole = F.filter(lines, lambda x: (x["length"] >= F.size(template["pairs"]) * low) & (x["distinct"] <= F.size(template["pairs"]) * high))
        stretches = F.concat(_let(places, windows), F.transform(whole, lambda x: F.struct(x["start"].alias("start"), x["length"].alias("length"))))
        return F.filter(F.transform(stretches, scored), lambda m: m["dice"] >= least)

    def search(words: Column, known: Column) -> Column:
        pairs = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), lambda x, i: F.concat_ws(" ", x["word"], F.get(words, i + 1)["word"]))
        starts = F.filter(F.transform(words, lambda x, i: F.when((i == 0) | (F.get(words, i - 1)["line"] != x["line"]), i)), lambda i: i.isNotNull())

        def compare(pairs: Column) -> Column:
            common = F.array_intersect(pairs, listed(sorted({p for _, _, pairs in named for p in pairs})))
            near = _let(common, lambda c: F.when(F.size(c) >= fewest, F.filter(known, lambda t: F.size(F.array_intersect(t["pairs"], c)) >= t["needed"])))
            lines = _let(starts, lambda s: F.transform(s, lambda x, i: _let(F.coalesce(F.get(s, i + 1), F.size(words)) - x - 1, lambda n: F.struct(
                x.alias("start"), n.alias("length"), F.size(F.array_distinct(F.slice(pairs, x + 1, n))).alias("distinct")))))
            return _let(near, lambda near: F.when(F.size(near) > 0, _let(lines, lambda lines: _separate(
                F.flatten(F.transform(near, lambda t: matches(words, pairs, lines, t)))))))

        return _let(pairs, compare)

    text = F.coalesce(column("text"), F.lit(""))
    worth = reduce(or_, [_has(F.lower(text), w) for w in _telling_words([pairs for _, _, pairs in named], least)])
    words = F.flatten(F.transform(_lines(text), lambda line, i: F.transform(
        F.array_remove(F.split(line, " "), ""), lambda w: F.struct(w.alias("word"), i.alias("line")))))
    found = _let(templates, lambda known: _let(words, lambda w: search(w, known)))
    kept = [column(c) for c in docs.columns if c != "license_lines"]
    none = F.array().cast("array<struct<line:int,license:string,dice:double>>")
    return docs.select(*kept, F.coalesce(F.when(worth, found), none).alias("license_lines"))
