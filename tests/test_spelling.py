from streamtally.operators import spelling
from streamtally.plans import channel


def one_slip(a: str, b: str) -> bool:
    """Whether one insertion, deletion, replacement or swap turns ``a`` into ``b``."""
    if len(a) == len(b):
        differ = [i for i in range(len(a)) if a[i] != b[i]]
        return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1
                                    and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]])
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_report(totals: dict[str, int], min_length: int, ratio: int) -> list[tuple]:
    words = {w: n for w, n in totals.items() if len(w) >= min_length and not set(w) & set("0123456789")}
    found = []
    for word, n in words.items():
        better = [(-m, c) for c, m in words.items() if m >= ratio * n and c != word and one_slip(word, c)]
        if better:
            found.append((word, n, min(better)[1], -min(better)[0]))
    return sorted(found)


def test_slips_by_hand(spark):
    totals = {"church": 900, "chruch": 2, "churh": 9, "churchh": 1, "xchurch": 10, "chxrch": 3, "hcurhc": 1,
              "church1": 1, "curch": 1, "chur": 1, "école": 300, "ecole": 300, "écolé": 1, "éocle": 1, "ecol": 1}
    table = spark.createDataFrame(list(totals.items()), "word string, count long")
    found = sorted(map(tuple, spelling.misspellings(table, 5, 100).collect()))
    assert found == plain_report(totals, 5, 100)
    assert {f[0] for f in found} == {"chruch", "churh", "churchh", "chxrch", "curch", "écolé", "éocle"}


def test_report_matches_comparing_all_words(spark, sf_small):
    totals = {r.word: r["count"] for r in channel.counts.count_words(channel._words(spark, sf_small)).collect()}
    found = channel.misspelling_report(spark, sf_small, ratio=10).collect()
    assert sorted(map(tuple, found)) == plain_report(totals, 5, 10)
