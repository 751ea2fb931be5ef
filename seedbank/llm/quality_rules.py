"""Quality rules on documents and on the hosts they come from, in Spark expressions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedbank.storage import materialize

_SPACE = " \t\n\x0b\x0c\r"
_SPACES = r"[\x20\x09-\x0D]+"


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one when ``df`` has such a column."""
    while name.lower() in {c.lower() for c in df.columns}:
        name += "_"
    return name


def _repeated(windows: Column) -> Column:
    """The first words, in order, of the windows that occur more than once.

    ``windows`` is the sorted array of (h, at): the hash of each window and its first word.
    """
    again = F.transform(
        windows,
        lambda x, k: F.when((x.h == F.get(windows, k - 1).h) | (x.h == F.get(windows, k + 1).h), x.at),
    )
    return F.sort_array(F.filter(again, lambda x: x.isNotNull()))


def _measured(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a struct ``name`` of counts over each row's whole text."""
    text, words, windows, again, lines = (free_name(docs, f"{name}_{x}") for x in ("text", "words", "windows", "again", "lines"))
    word = F.col(words)
    steps = docs.withColumn(text, F.btrim(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(_SPACE)))
    steps = steps.withColumn(words, F.when(F.col(text) == "", F.array().cast("array<string>")).otherwise(F.split(text, _SPACES)))
    hashed = F.transform(
        F.slice(word, 1, F.greatest(F.size(word) - 2, F.lit(0))),
        lambda w, k: F.struct(F.xxhash64(w, F.get(word, k + 1), F.get(word, k + 2)).alias("h"), k.alias("at")),
    )
    steps = steps.withColumn(windows, F.sort_array(hashed))
    steps = steps.withColumn(again, _repeated(F.col(windows)))
    steps = steps.withColumn(lines, F.filter(F.split(F.col("text").cast("string"), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    covered = F.transform(again, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(F.col(again), k + 1) - x, F.lit(3))))
    counts = F.struct(
        F.size(word).cast("long").alias("n_words"),
        F.length(F.array_join(word, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.coalesce(F.size(lines) - F.size(F.array_distinct(lines)), F.lit(0)).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_repeat_words"),
    )
    return steps.withColumn(name, counts).drop(text, words, windows, again, lines)


def _rules(found: str) -> dict[str, Column]:
    """The rules, by name: true for a document that fails."""
    n = {x: F.col(f"{found}.{x}") for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    return {
        "short": n["n_words"] < 50,
        "repetitive": 100 * n["n_repeat_words"] > 50 * n["n_words"],
        "symbols": 2 * n["n_symbols"] > n["n_words"],
        "same_lines": 10 * n["n_dup_lines"] > 3 * n["n_words"],
        "word_length": (n["word_chars"] < 2 * n["n_words"]) | (n["word_chars"] > 15 * n["n_words"]),
    }


def host_rates(rules: DataFrame, host: str) -> DataFrame:
    """The share of each host's documents that fails each rule, shrunk towards all hosts' shares.

    ``rules`` has the column ``host`` and boolean columns, one for each rule. A beta prior is
    fitted to the hosts' shares by their mean and by their variance beyond what chance gives to
    hosts with so few documents, so that a host with few documents is
    judged by what is usual and one with many by its own. Returns ``host`` and a share for each
    rule.
    """
    names = [c for c in rules.columns if c != host]
    hosts = materialize(
        rules.where(F.col(host).isNotNull()).groupBy(host).agg(F.count("*").alias("n_"), *(F.count_if(c).alias(c) for c in names)),
        "host_failures",
    )
    moments = hosts.agg(
        F.avg(1 / F.col("n_")).alias("chance_"),
        *(f(F.col(c) / F.col("n_")).alias(f"{k}_{c}") for c in names for k, f in (("mean", F.avg), ("var", F.var_samp))),
    ).first()
    chance = moments["chance_"] or 1.0
    shares = []
    for c in names:
        mean, variance = moments[f"mean_{c}"] or 0.0, moments[f"var_{c}"] or 0.0
        # Hosts of one document each do not tell how much hosts differ.
        variance = (variance - mean * (1 - mean) * chance) / (1 - chance) if chance < 1 else 0.0
        # The weight of the prior in documents; hosts that are all alike get a strong one.
        weight = min(max(mean * (1 - mean) / variance - 1, 1.0), 1e6) if variance > 0 else 1e6
        shares.append(((F.col(c) + mean * weight) / (F.col("n_") + weight)).alias(c))
    return hosts.select(host, *shares)


def _judged(docs: DataFrame, host: str, most_failures: float) -> tuple[DataFrame, str]:
    """``docs`` with a struct of counts and verdicts, and its name. Measured once, into a scratch table."""
    name = free_name(docs, "quality")
    measured = materialize(_measured(docs, name), "document_quality")
    rules = _rules(name)
    shares = host_rates(measured.select(F.col(host).alias("host"), *(c.alias(k) for k, c in rules.items())), "host")
    # A host is named once here, and only those that fail are joined back to the documents.
    own, bad = free_name(measured, "bad_host"), F.greatest(*rules) > most_failures
    failing = materialize(shares.where(bad).select(F.col("host").alias(own)), "failing_hosts")
    joined = measured.join(failing, measured[host] == failing[own], "left")
    base = rules["short"] | rules["repetitive"]
    kept = ~base & (F.col(own).isNull() | ~F.greatest(*rules.values()))
    verdict = F.struct(f"{name}.*", base.alias("base_failed"), kept.alias("kept"))
    return joined.withColumn(name, verdict).drop(own), name


def quality_verdicts(docs: DataFrame, host: str = "source", most_failures: float = 0.5) -> DataFrame:
    """Counts over every document's whole text, and whether to keep it.

    A document fails by itself when it has under 50 words or when more than half of them lie in
    runs of three that occur again. Its host decides how strict the other rules are: five rules (too short, repetitive,
    many symbols, repeated lines, odd word lengths) are counted over all documents of each host
    (column ``host``), their failure rates are shrunk with a beta prior fitted to all hosts, and a
    host with a rate above ``most_failures`` loses every document that fails any of the five.
    Documents that pass them all are kept wherever they come from.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` and ``kept``. One row comes back for each row; a null text
    is empty, documents without a host are judged by themselves, an empty table gives no rows.
    """
    columns = docs.select(F.col("doc_id").cast("long"), "text", F.col(host).alias("host"))
    name = free_name(columns, "quality")
    measured, name = _judged(columns, "host", most_failures)
    return measured.select("doc_id", f"{name}.*")


def keep_good_documents(docs: DataFrame, host: str = "source", most_failures: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_verdicts` keeps, with all their columns."""
    judged, name = _judged(docs, host, most_failures)
    return judged.where(F.col(f"{name}.kept")).select(*(F.col(f"`{c}`") for c in docs.columns))
