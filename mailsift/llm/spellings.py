"""Group spelling variants: words one edit apart, and the usual form of each.

Two words one edit apart agree in all but a window around the edit. Words are filed by what
surrounds a window, first under each half of the word; files that stay large are filed again by
half the window, until all that is left open is one character. The words of one file are compared by
dynamic programming along their sorted list: a row of the edit matrix belongs to a prefix, so words
keep the rows they share with the word before, and where no word is within one edit of a
prefix, all words that begin with it are skipped.
"""

import itertools
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.session import stored

#: Words of one file that a task compares at once; larger files are split while they can be.
CROWD = 20_000
#: Words that share a scan of a file.
BLOCK = 8_192


def tokens(docs: DataFrame, pattern: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, word): every match of ``pattern`` in the texts, with A-Z lower-cased; null texts have none."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    # Other capitals must stay, which the faster function for lower case would change.
    small = F.when(F.col(text).rlike(r"[^\x00-\x7F\u00DF-\u00FF]"), F.translate(text, upper, lower)).otherwise(F.lower(text))
    return docs.select(F.col(id).alias("id"), F.explode(F.regexp_extract_all(small, F.lit(pattern), F.lit(0))).alias("word"))


def vocabulary(words: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """(word, n): how often each distinct ``word`` occurs, without short and rare ones."""
    long = words.where(F.length("word") >= min_length)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def one_edit_apart(queries: list[str], words: list[str]) -> Iterator[tuple[int, int]]:
    """Positions (query, word) that are one inserted, deleted or replaced character apart.

    ``words`` is sorted. A row of the edit matrix belongs to the first d characters of a word. Of it
    only the cells for the first d - 1, d and d + 1 characters of a query can lead to a single edit.
    They are kept for all queries at once, as sets of queries (bits of an integer): those equal so
    far, and those within one edit at each of the three cells.
    """
    shared = [0, *(len(commonprefix(pair)) for pair in zip(words, words[1:]))]
    everyone = (1 << len(queries)) - 1
    width = max(map(len, itertools.chain(queries, words))) + 2
    having: list[dict[str, int]] = [{} for _ in range(width + 1)]
    of_length = [0] * (width + 1)
    for k, query in enumerate(queries):
        of_length[len(query)] |= 1 << k
        for i, letter in enumerate(query, 1):
            having[i][letter] = having[i].get(letter, 0) | 1 << k
    longer = [everyone]
    for size in of_length:
        longer.append(longer[-1] & ~size)
    rows = [(everyone, 0, everyone, longer[1])]
    at = 0
    while at < len(words):
        word = words[at]
        del rows[shared[at] + 1 :]
        equal, short, same, long = rows[-1]
        for d in range(len(rows), len(word) + 1):
            letter = word[d - 1]
            short, same = short & having[d - 1].get(letter, 0) | equal, same & having[d].get(letter, 0) | equal
            equal &= having[d].get(letter, 0)
            long = long & having[d + 1].get(letter, 0) | equal & longer[d + 1]
            rows.append((equal, short, same, long))
            if not short | same | long:
                break
        else:
            d = len(word)
            found = short & of_length[d - 1] if d else 0
            found |= same & ~equal & of_length[d] | long & of_length[d + 1]
            while found:
                lowest = found & -found
                yield lowest.bit_length() - 1, at
                found ^= lowest
            at += 1
            continue
        # No word that begins like this one can be within an edit.
        at += 1
        while at < len(words) and shared[at] >= len(rows) - 1:
            at += 1


def _filed(words: DataFrame) -> DataFrame:
    """(file, size, start, end, word, n): every word under what surrounds each window an edit may lie in.

    A file takes words of ``size`` characters and of one more, the window being longer by one in
    those. A file with one open character holds no more words than there are pairs of letters.
    """
    length = F.length("word")
    sized = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).where("size >= 0")
    half = F.expr("size div 2")
    halves = F.array(F.struct(F.lit(0).alias("start"), half.alias("end")), F.struct(half.alias("start"), F.col("size").alias("end")))
    waiting = sized.select("word", "n", "size", F.explode(F.array_distinct(halves)).alias("window")).select("word", "n", "size", "window.*").where("end > start or size = 0")
    done = None
    while True:
        surroundings = F.concat(F.expr("left(word, start)"), F.expr("right(word, size - end)"))
        filed = waiting.select(F.concat_ws(" ", "size", "start", "end", surroundings).alias("file"), *waiting.columns)
        sizes = filed.where("end - start > 1").groupBy("file").agg(F.count(F.lit(1)).alias("words"))
        crowded = stored(sizes.where(F.col("words") > CROWD).select("file"), "crowded-files")
        if crowded.isEmpty():
            return filed if done is None else done.unionByName(filed)
        ready = filed.join(crowded, "file", "left_anti")
        done = ready if done is None else done.unionByName(ready)
        middle = F.expr("(start + end) div 2")
        parts = F.array(F.struct("start", middle.alias("end")), F.struct(middle.alias("start"), "end"))
        waiting = stored(filed.join(crowded, "file").select("word", "n", "size", F.explode(parts).alias("window")).select("word", "n", "size", "window.*"), "split-files")


def _near_in_file(rows: list[tuple]) -> Iterator[tuple]:
    """(word, near words, the most frequent one's n and itself) for the words of one file that have any."""
    _, size, start, end = rows[0][:4]
    words = sorted((word[start : end + len(word) - size], word, n) for *_, word, n in rows)
    short = [k for k, w in enumerate(words) if len(w[1]) == size]
    found: dict[int, list[int]] = {}
    for block in range(0, len(short), BLOCK):
        queries = short[block : block + BLOCK]
        for query, at in one_edit_apart([words[k][0] for k in queries], [w[0] for w in words]):
            a, b = words[queries[query]], words[at]
            if len(b[1]) == size:
                found.setdefault(at, []).append(queries[query])
            # A character added behind the window is found under the next window, too.
            elif end == size or a[0] != b[0][: end - start]:
                found.setdefault(at, []).append(queries[query])
                found.setdefault(queries[query], []).append(at)
    for at, near in found.items():
        n, word = min((-words[k][2], words[k][1]) for k in near)
        yield words[at][1], len(near), -n, word


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    files = (list(file) for _, file in itertools.groupby(rows, key=lambda row: row[0]))
    found = (row for file in files if len(file) > 1 for row in _near_in_file(file))
    while part := list(itertools.islice(found, 10_000)):
        columns = [pa.array(c, t) for c, t in zip(zip(*part), [pa.string(), pa.int64(), pa.int64(), pa.string()])]
        yield pa.RecordBatch.from_arrays(columns, ["word", "n_near", "best_n", "best"])


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the end of each word's chain of forms, found by doubling steps."""
    steps = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = stored(steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "forms")
        steps = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return steps


def variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of (word, n), whose words are distinct.

    ``n_near`` counts the words one edit away. The most frequent of them (the first in code-point
    order, if several are) is the word's form if it is at least ``ratio`` times as frequent, and
    ``root`` is where following forms ends. Words without a form are their own root. Null words
    are left out; without words there are no rows.
    """
    words = stored(words.where(F.col("word").isNotNull()).select("word", F.col("n").cast("long").alias("n")), "vocabulary")
    filed = _filed(words).select("file", "size", "start", "end", "word", "n")
    near = filed.repartition("file").sortWithinPartitions("file").mapInArrow(_near_words, "word string, n_near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    judged = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")
    )
    judged = stored(judged, "spellings")
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
