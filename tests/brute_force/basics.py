"""Reference implementations of the core formulas, written as directly as possible."""

import csv
import io
import math
import re
from collections import Counter
from functools import cache, cached_property
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq

CONTACT_PATTERN = re.compile(r"[qQ]{2}\s*:\s*(\d+)")
STRICT_CONTACT_PATTERN = re.compile(r"[qQ]{2}:\d+")
RELAY_PATTERN = re.compile(r"\(\[((?:\d{1,3}\.){3}\d{1,3})\]\)")


def clean(text):
    return "".join(char for char in text or "" if "一" <= char <= "龥")


def relay(text):
    match = RELAY_PATTERN.search(text or "")
    return match and match[1]


def flag(text, pattern=CONTACT_PATTERN):
    return int(bool(pattern.search(text or "")))


def segment_text(text, freqs, total_freq=None, max_word_len=None):
    total_freq = total_freq or sum(freqs.values()) or 1
    max_word_len = max_word_len or max(map(len, freqs), default=1)
    best = {len(text): (0.0, "")}
    for start in reversed(range(len(text))):
        words = {
            text[start : start + size] for size in range(1, max_word_len + 1)
        } & freqs.keys() or {text[start]}
        candidates = [
            (
                math.log(freqs.get(word, 1) / total_freq) + best[start + len(word)][0],
                word,
            )
            for word in words
        ]
        max_score = max(candidates)[0]
        best[start] = max_score, max(
            (word for score, word in candidates if score >= max_score - 1e-9), key=len
        )
    words, start = [], 0
    while start < len(text):
        words.append(best[start][1])
        start += len(words[-1])
    return words


class Tagger:
    """HMM tagger that re-segments runs of single-character tokens by scoring every candidate word at every position."""

    def __init__(self, freqs):
        self.freqs, self.n = freqs, Counter()
        for word, freq in freqs.items():
            self.n["start"] += freq
            for prev_tag, tag, char in self.steps(word):
                self.n.update(
                    {tag: freq, (prev_tag, "then", tag): freq, (tag, char): freq}
                )

    @staticmethod
    def steps(word):
        tags = "S" if len(word) == 1 else "B" + "M" * (len(word) - 2) + "E"
        return zip(["start", *tags], tags, word)

    def weight(self, word):
        counts = self.n
        probs = (
            (counts[p, "then", t] + 1)
            / (counts[p] + 2)
            * (counts[t, c] + 1)
            / (counts[t] + 20902)
            for p, t, c in self.steps(word)
        )
        return math.fsum(map(math.log, probs))

    def best_cut(self, text):
        best = {len(text): (0.0, [])}
        log_prob = cache(self.weight)
        for start in reversed(range(len(text))):
            scores = {
                end: log_prob(text[start:end]) + best[end][0]
                for end in range(start + 1, len(text) + 1)
            }
            max_score = max(scores.values())
            end = max(end for end, score in scores.items() if score >= max_score - 1e-9)
            best[start] = max_score, [text[start:end], *best[end][1]]
        return best[0][1]

    def recut(self, words):
        tokens = []
        for is_single_char, run in groupby(words, lambda word: len(word) == 1):
            run = list(run)
            tokens += (
                self.best_cut("".join(run))
                if is_single_char and "".join(run) not in self.freqs
                else run
            )
        return tokens


def parse_csv_records(text, has_header, has_labels):
    """Yield (record_no, text, label, status) for each record, parsed with the standard library's CSV reader."""
    rows = [row for row in csv.reader(io.StringIO(text or "", newline=None)) if row][
        int(has_header) :
    ]
    for record_no, row in enumerate(rows, 1):
        if not has_labels:
            yield record_no, row[0], None, "ok"
        elif len(row) == 2 and row[1] in ("0", "1"):
            yield record_no, row[0], int(row[1]), "ok"
        else:
            yield record_no, row[0], None, (
                "bad_label" if len(row) == 2 else "bad_fields"
            )


def snap_to_zero(value, tolerance=1e-9):
    return 0.0 if abs(value) <= tolerance else value


def safe_divide(numerator, denominator):
    return numerator / denominator if denominator else None


def compute_error_metrics(pairs):
    """Return (total, FP, FN, accuracy, FP / total, FN / total) for (label, prediction) pairs."""
    confusion_matrix = Counter(pairs)
    total = confusion_matrix.total()
    fp = confusion_matrix[0, 1]
    fn = confusion_matrix[1, 0]
    return (
        total,
        fp,
        fn,
        safe_divide(total - fp - fn, total),
        safe_divide(fp, total),
        safe_divide(fn, total),
    )


class LogOddsModel:
    def __init__(self, examples, floor=1e-30):
        self.floor = floor
        self.mails = [0, 0]
        self.counts = [Counter(), Counter()]
        for bag, label in examples:
            self.mails[label] += 1
            self.counts[label].update(bag)

    @property
    def prior(self):
        return math.log(self.mails[1] / self.mails[0])

    def llr(self, term):
        ham_rate, spam_rate = (
            (self.counts[label][term] or self.floor) / self.mails[label]
            for label in (0, 1)
        )
        return snap_to_zero(math.log(spam_rate / ham_rate), 1e-12)

    def score(self, bag, weighted=False):
        return snap_to_zero(
            self.prior
            + sum(self.llr(term) * (n if weighted else 1) for term, n in bag.items())
        )

    def judge(self, bag, weighted=False):
        score = self.score(bag, weighted)
        return score, int(score > 0)


class TfidfVectorizer:
    def __init__(self, bags, min_count=3):
        self.cf, self.df = Counter(), Counter()
        for bag in bags:
            self.cf.update(bag)
            self.df.update(bag.keys())
        self.ids = {
            term: i
            for i, term in enumerate(
                sorted(t for t, n in self.cf.items() if n >= min_count)
            )
        }
        self.idf = {term: math.log(len(bags) / self.df[term]) for term in self.ids}

    def tf(self, bag, mode="count"):
        in_vocab_counts = {term: n for term, n in bag.items() if term in self.ids}
        total = sum(in_vocab_counts.values())
        return {
            term: {"count": float(n), "rate": n / total, "binary": 1.0}[mode]
            for term, n in in_vocab_counts.items()
        }

    def tfidf(self, bag, mode="count"):
        return {term: tf * self.idf[term] for term, tf in self.tf(bag, mode).items()}


class NaiveBayesModel:
    """Multinomial naive Bayes trained on (bag of words, soft label) pairs, where the label is the spam probability."""

    def __init__(self, examples, features=None, mode="count"):
        self.features = features or TfidfVectorizer([bag for bag, _ in examples])
        self.mode = mode
        self.mails = [0, 0]
        self.sums = [Counter(), Counter()]
        for bag, spam_prob in examples:
            for label, weight in enumerate((1 - spam_prob, spam_prob)):
                if weight:
                    self.mails[label] += weight
                    self.sums[label].update(
                        {
                            term: weight * x
                            for term, x in self.features.tfidf(bag, mode).items()
                        }
                    )
        self.totals = [sums.total() + len(self.features.ids) for sums in self.sums]

    def log_prior(self, label):
        return math.log((self.mails[label] + 1) / (sum(self.mails) + 2))

    def log_likelihood(self, label, term):
        return math.log((self.sums[label][term] + 1) / self.totals[label])

    def margin(self, bag):
        tfidf_items = self.features.tfidf(bag, self.mode).items()
        ham_score, spam_score = (
            self.log_prior(c)
            + sum(x * self.log_likelihood(c, term) for term, x in tfidf_items)
            for c in (0, 1)
        )
        return spam_score - ham_score


def sigmoid(margin):
    return (1 + np.tanh(margin / 2)) / 2


class LogisticModel:
    def __init__(self, examples, step=0.005, features=None):
        self.features = features or TfidfVectorizer([bag for bag, _ in examples])
        term_ids = self.features.ids
        entries = [
            (row, term_ids[t], x)
            for row, (bag, _) in enumerate(examples)
            for t, x in self.features.tfidf(bag).items()
        ]
        self.rows, self.columns = (
            np.array([entry[axis] for entry in entries], int) for axis in (0, 1)
        )
        self.values = np.array([entry[2] for entry in entries])
        self.labels = np.array([label for _, label in examples])
        self.weights = np.zeros(len(term_ids))
        for self.iterations in range(1, 101):
            update = step / math.sqrt(self.iterations) * self.gradient(self.weights)
            self.weights = self.weights - update
            if self.iterations > 1 and np.linalg.norm(update) < 0.001 * max(
                np.linalg.norm(self.weights), 1
            ):
                break

    def train_margins(self, weights):
        return np.bincount(
            self.rows, self.values * weights[self.columns], len(self.labels)
        )

    def gradient(self, weights):
        residuals = sigmoid(self.train_margins(weights)) - self.labels
        gradient_sums = np.bincount(
            self.columns, self.values * residuals[self.rows], len(weights)
        )
        return gradient_sums / len(residuals) + 0.01 * weights

    def objective(self, weights):
        margins = self.train_margins(weights)
        return np.mean(
            np.logaddexp(0, margins) - self.labels * margins
        ) + 0.005 * np.sum(weights**2)

    def margin(self, bag):
        return math.fsum(
            self.weights[self.features.ids[term]] * x
            for term, x in self.features.tfidf(bag).items()
        )


class Mail:
    def __init__(self, row, tables):
        self.__dict__.update(row)
        self.label = {"0": 0, "1": 1}.get(row.get("label"))
        self.relay = relay(row["text"])
        self.tables = tables

    @cached_property
    def words(self):
        return segment_text(
            clean(self.text), self.tables.freqs, self.tables.total, self.tables.longest
        )

    @cached_property
    def recut_words(self):
        return self.tables.tagger.recut(self.words)

    @cached_property
    def guessed(self):
        return [
            word
            for word in self.recut_words
            if len(word) > 1 and word not in self.tables.freqs
        ]

    @cached_property
    def bag(self):
        return Counter(self.words)

    @cached_property
    def terms(self):
        return Counter(
            word for word in self.words if word not in self.tables.stop_words
        )


@cache
class InMemoryCorpus:
    """A directory of Parquet tables loaded into memory, with cached models shared across queries."""

    def __init__(self, data_dir):
        self.folder, self.freqs = data_dir, Counter()
        for row in self.rows("lexicon"):
            if row["word"] and (row["freq"] or 0) > 0:
                self.freqs[row["word"]] += row["freq"]
        self.total, self.longest = self.freqs.total(), max(
            map(len, self.freqs), default=1
        )
        self.stop_words = {
            (row["entry"] or "").strip() for row in self.rows("stop_list")
        }
        self.train, self.dev, self.test, self.raw = (
            sorted(
                (Mail(row, self) for row in self.rows(f"{split}_mail")),
                key=lambda mail: mail.mail_id,
            )
            for split in ("train", "dev", "test", "raw")
        )
        self.splits = [
            (split, mail)
            for split in ("train", "dev", "test")
            for mail in getattr(self, split)
        ]
        self.feed = {
            row["message_id"]: Mail(row, self) for row in self.rows("mail_feed")
        }

    def rows(self, table_name):
        return pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()

    @cached_property
    def reports(self):
        """Valid, deduplicated reports as (message, label, reported_at, report_id) tuples, earliest first."""
        unique_rows = {
            row["report_id"]: row for row in self.rows("user_reports")
        }.values()
        valid_rows = (
            row
            for row in unique_rows
            if row["label"] in ("0", "1") and row["message_id"] in self.feed
        )
        matched_reports = [
            (
                self.feed[r["message_id"]],
                int(r["label"]),
                r["reported_at"],
                r["report_id"],
            )
            for r in valid_rows
        ]
        return sorted(matched_reports, key=lambda report: report[2:])

    @cached_property
    def tagger(self):
        return Tagger(self.freqs)

    @cached_property
    def examples(self):
        return [(mail.bag, mail.label) for mail in labeled(self.train)]

    @cached_property
    def log_odds(self):
        return LogOddsModel((mail.terms, mail.label) for mail in labeled(self.train))

    @cached_property
    def features(self):
        return TfidfVectorizer([bag for bag, _ in self.examples])

    @cached_property
    def bayes(self):
        return NaiveBayesModel(self.examples)

    @cached_property
    def logistic(self):
        return LogisticModel(self.examples)

    @cached_property
    def reputation(self):
        return get_latest_relay_labels(self.train)

    def trust(self, mail):
        return {0: 1, 1: -1, None: 0}[self.reputation.get(mail.relay)]

    def margins(self, mail):
        return self.bayes.margin(mail.bag), self.logistic.margin(mail.bag)

    def verdicts(self, mail):
        return tuple(int(margin > 0) for margin in self.margins(mail))


def labeled(mails):
    return [mail for mail in mails if mail.label is not None]


def get_latest_relay_labels(mails, key=lambda address: address):
    return {key(mail.relay): mail.label for mail in labeled(mails) if mail.relay}


def group_by_key(items, key):
    groups = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    groups.pop(None, None)
    return groups.items()
