"""Reference implementations of every deterministic query. Each function is named after its query."""

import math
from collections import Counter
from datetime import timedelta
from itertools import groupby, product

import numpy as np

from tests.brute_force.basics import (
    CONTACT_PATTERN,
    STRICT_CONTACT_PATTERN,
    NaiveBayesModel,
    TfidfVectorizer,
    LogisticModel,
    LogOddsModel,
    clean,
    segment_text,
    compute_error_metrics,
    flag,
    group_by_key,
    labeled,
    get_latest_relay_labels,
    safe_divide,
    sigmoid,
)

REFERENCE_QUERIES = {}


def register_reference_query(schema):
    def register(query_fn):
        REFERENCE_QUERIES[query_fn.__name__] = schema, query_fn
        return query_fn

    return register


@register_reference_query("mail_id bigint, cleaned string, n_chars bigint")
def clean_text(t):
    return [(m.mail_id, clean(m.text), len(clean(m.text))) for m in t.train]


@register_reference_query("split string, mail_id bigint, words string, n_words bigint")
def segment_corpus(t):
    return [
        (split, m.mail_id, " ".join(m.words), len(m.words)) for split, m in t.splits
    ]


@register_reference_query("word string, start_freq bigint, freq bigint")
def lexicon_reestimate(t):
    freqs = t.freqs
    for _ in range(3):
        total = sum(freqs.values())
        counts = Counter(
            word
            for m in t.train
            for word in segment_text(clean(m.text), freqs, total, t.longest)
        )
        freqs = {word: counts[word] + 1 for word in freqs}
    return [(word, t.freqs[word], freq) for word, freq in freqs.items()]


@register_reference_query("mail_id bigint, term string, n bigint")
def term_counts(t):
    return [(m.mail_id, term, n) for m in t.train for term, n in m.terms.items()]


@register_reference_query("term string, term_id int, cf bigint, df bigint, idf double")
def build_vocabulary(t):
    f = t.features
    return [
        (term, term_id, f.cf[term], f.df[term], f.idf[term])
        for term, term_id in f.ids.items()
    ]


@register_reference_query(
    "split string, mail_id bigint, term_id int, label int, n bigint, tfidf double"
)
def featurize_corpus(t):
    f = t.features
    return [
        (s, m.mail_id, f.ids[w], m.label, m.bag[w], x)
        for s, m in t.splits
        for w, x in f.tfidf(m.bag).items()
    ]


def compute_dev_tfidf(t, mode):
    f = t.features
    return [
        (m.mail_id, f.ids[term], tf, tf * f.idf[term])
        for m in t.dev
        for term, tf in f.tf(m.bag, mode).items()
    ]


@register_reference_query("mail_id bigint, term_id int, tf double, tfidf double")
def tf_rate(t):
    return compute_dev_tfidf(t, "rate")


@register_reference_query("mail_id bigint, term_id int, tf double, tfidf double")
def tf_binary(t):
    return compute_dev_tfidf(t, "binary")


@register_reference_query(
    "term string, term_id int, old_term_id int, cf bigint, df bigint, idf double"
)
def vocabulary_refresh(t):
    f = TfidfVectorizer([m.bag for m in labeled(t.train + t.raw)])
    return [
        (term, i, t.features.ids.get(term), f.cf[term], f.df[term], f.idf[term])
        for term, i in f.ids.items()
    ]


def build_document_bags(t):
    def count_words(text):
        return Counter(
            "".join(run)
            for is_word, run in groupby((text or "").lower(), str.isalpha)
            if is_word
        )

    return {row["doc_id"]: count_words(row["text"]) for row in t.rows("documents")}


@register_reference_query(
    "doc_id bigint, term_id bigint, term string, n bigint, tfidf double"
)
def spaced_text_tfidf(t):
    bags = build_document_bags(t)
    f = TfidfVectorizer(list(bags.values()))
    return [
        (doc, f.ids[term], term, bag[term], x)
        for doc, bag in bags.items()
        for term, x in f.tfidf(bag).items()
    ]


@register_reference_query("doc_id bigint, label int, score double, prediction int")
def spaced_text_log_odds(t):
    bags = build_document_bags(t)
    labels = {
        row["doc_id"]: 1 - row["quality"]
        for row in t.rows("labels")
        if row["quality"] in (0, 1)
    }
    model = LogOddsModel(
        (bag, labels[doc]) for doc, bag in bags.items() if doc in labels
    )
    return [(doc, labels.get(doc), *model.judge(bag)) for doc, bag in bags.items()]


@register_reference_query("doc_id bigint, label int, margin double, prediction int")
def spaced_text_logistic(t):
    bags = build_document_bags(t)
    labels = {
        row["doc_id"]: 1 - row["quality"]
        for row in t.rows("labels")
        if row["quality"] in (0, 1)
    }
    model = LogisticModel(
        [(bag, labels[doc]) for doc, bag in bags.items() if doc in labels]
    )
    return [
        (doc, labels.get(doc), margin := model.margin(bag), int(margin > 0))
        for doc, bag in bags.items()
    ]


@register_reference_query(
    "split string, mail_id bigint, label int, score double, prediction int"
)
def log_odds_job(t):
    return [
        (split, m.mail_id, m.label, *t.log_odds.judge(m.terms)) for split, m in t.splits
    ]


@register_reference_query(
    "split string, mail_id bigint, label int, words string, guessed bigint, score double, prediction int"
)
def unseen_words_job(t):
    def count_terms(m):
        return Counter(word for word in m.recut_words if word not in t.stop_words)

    model = LogOddsModel((count_terms(m), m.label) for m in labeled(t.train))
    for split, m in t.splits:
        yield split, m.mail_id, m.label, " ".join(m.recut_words), len(
            m.guessed
        ), *model.judge(count_terms(m))


@register_reference_query("word string, uses bigint, mails bigint")
def guessed_words(t):
    old, new = (
        TfidfVectorizer([Counter(m.guessed) for m in mails])
        for mails in (t.train, t.dev + t.test)
    )
    return [
        (word, count, new.df[word])
        for word, count in new.cf.items()
        if word not in old.cf
    ]


@register_reference_query("doc_id bigint, term string, n bigint")
def spaced_term_counts(t):
    return [
        (doc, *entry)
        for doc, bag in build_document_bags(t).items()
        for entry in bag.items()
    ]


def build_term_count_rows(model):
    ham, spam = model.counts
    return [
        (term, spam[term], ham[term], model.mails[1], model.mails[0])
        for term in ham + spam
    ]


@register_reference_query(
    "term string, spam_count bigint, ham_count bigint, spam_mails bigint, ham_mails bigint, llr double"
)
def term_log_odds(t):
    return [(*row, t.log_odds.llr(row[0])) for row in build_term_count_rows(t.log_odds)]


@register_reference_query(
    "label int, term string, n bigint, added bigint, class_total bigint, class_mails bigint"
)
def merge_term_counts(t):
    merged, new = (
        LogOddsModel((m.terms, m.label) for m in labeled(mails))
        for mails in (t.train + t.raw, t.raw)
    )
    for label, counts in enumerate(merged.counts):
        total = counts.total()
        yield from (
            (label, term, n, new.counts[label][term], total, merged.mails[label])
            for term, n in counts.items()
        )


@register_reference_query("mail_id bigint, score double, prediction int")
def log_odds_weighted(t):
    return [(m.mail_id, *t.log_odds.judge(m.terms, weighted=True)) for m in t.dev]


@register_reference_query("mail_id bigint, term_rank int, term string, llr double")
def top_terms(t):
    for m in t.dev:
        top_k = sorted(
            m.terms, key=lambda term: (-round(t.log_odds.llr(term), 9), term)
        )[:15]
        yield from (
            (m.mail_id, rank, term, t.log_odds.llr(term))
            for rank, term in enumerate(top_k, 1)
        )


@register_reference_query(
    "mail_id bigint, terms_used int, score double, prediction int"
)
def strongest_terms_predict(t):
    for m in t.dev:
        top_k = sorted(
            m.terms, key=lambda term: (-round(abs(t.log_odds.llr(term)), 9), term)
        )[:15]
        yield m.mail_id, len(top_k), *t.log_odds.judge(Counter(top_k))


@register_reference_query(
    "split string, mail_id bigint, kind string, text string, label int, prediction int, score double"
)
def log_odds_audit(t):
    for split, m in t.splits:
        score, prediction = t.log_odds.judge(m.terms)
        kinds = {
            "false_positive": (m.label, prediction) == (0, 1),
            "false_negative": (m.label, prediction) == (1, 0),
            "close_call": m.label is not None and abs(score) < 0.2,
        }
        yield from (
            (split, m.mail_id, kind, m.text, m.label, prediction, score)
            for kind in kinds
            if kinds[kind]
        )


@register_reference_query("line_no bigint, prediction int")
def write_predictions(t):
    return [(line, t.log_odds.judge(m.terms)[1]) for line, m in enumerate(t.test, 1)]


@register_reference_query(
    "mail_id bigint, mailbox_id bigint, model string, score double, prediction int"
)
def per_mailbox_log_odds(t):
    mailboxes = group_by_key(labeled(t.train), lambda m: m.mailbox_id)
    mailbox_models = {
        mailbox_id: model
        for mailbox_id, mails in mailboxes
        if all((model := LogOddsModel((m.terms, m.label) for m in mails)).mails)
    }
    for m in t.dev:
        kind = "personal" if m.mailbox_id in mailbox_models else "shared"
        yield m.mail_id, m.mailbox_id, kind, *mailbox_models.get(
            m.mailbox_id, t.log_odds
        ).judge(m.terms)


@register_reference_query("mail_id bigint, label int, score double, prediction int")
def leave_one_out_scores(t):
    model = LogOddsModel((m.terms, m.label) for m in labeled(t.train))
    for m in labeled(t.train):
        model.mails[m.label] -= 1
        model.counts[m.label].subtract(m.terms)
        yield m.mail_id, m.label, *(
            model.judge(m.terms) if all(model.mails) else (None, None)
        )
        model.mails[m.label] += 1
        model.counts[m.label].update(m.terms)


@register_reference_query(
    "mail_id bigint, old_score double, new_score double, new_prediction int"
)
def retrain_flips(t):
    retrained = LogOddsModel((m.terms, m.label) for m in labeled(t.train + t.raw))
    rows = [
        (m.mail_id, t.log_odds.score(m.terms), *retrained.judge(m.terms))
        for m in t.test
    ]
    return [row for row in rows if (row[1] > 0) != row[3]]


@register_reference_query(
    "label int, term_id int, term string, log_prior double, log_likelihood double"
)
def naive_bayes_fit(t):
    pairs = product((0, 1), t.features.ids.items())
    return [
        (c, i, term, t.bayes.log_prior(c), t.bayes.log_likelihood(c, term))
        for c, (term, i) in pairs
    ]


def build_margin_rows(t, model):
    return [
        (split, m.mail_id, m.label, margin := model.margin(m.bag), int(margin > 0))
        for split, m in t.splits
    ]


@register_reference_query(
    "split string, mail_id bigint, label int, margin double, prediction int"
)
def naive_bayes_predict(t):
    return build_margin_rows(t, t.bayes)


@register_reference_query(
    "mail_id bigint, start_margin double, margin double, prediction int"
)
def semi_supervised_bayes(t):
    model = t.bayes
    for _ in range(5):
        model = NaiveBayesModel(
            t.examples + [(m.bag, float(sigmoid(model.margin(m.bag)))) for m in t.test],
            t.features,
        )
    return [
        (
            m.mail_id,
            t.bayes.margin(m.bag),
            margin := model.margin(m.bag),
            int(margin > 0),
        )
        for m in t.test
    ]


@register_reference_query(
    "split string, mail_id bigint, label int, margin double, prediction int"
)
def logistic_job(t):
    return build_margin_rows(t, t.logistic)


@register_reference_query("term_id int, term string, weight double, rounds int")
def logistic_fit(t):
    return [
        (i, term, t.logistic.weights[i], t.logistic.iterations)
        for term, i in t.features.ids.items()
    ]


class AnyVerdict:
    """A wildcard prediction that compares equal to both 0 and 1."""

    def __eq__(self, other):
        return other in (0, 1)


def compute_majority_labels(t):
    counts = Counter((t.verdicts(m), m.label) for m in labeled(t.train))
    count_diffs = {
        pair: counts[pair, 1] - counts[pair, 0] for pair in product((0, 1), repeat=2)
    }
    return {
        pair: int(diff > 0) if diff else AnyVerdict()
        for pair, diff in count_diffs.items()
    }


@register_reference_query(
    "split string, mail_id bigint, label int, bayes_prediction int, logistic_prediction int, prediction int"
)
def stacked_job(t):
    majority = compute_majority_labels(t)
    return [
        (split, m.mail_id, m.label, *(pair := t.verdicts(m)), majority[pair])
        for split, m in t.splits
    ]


@register_reference_query(
    "mail_id bigint, bayes_margin double, logistic_margin double, prediction int"
)
def save_and_reload_models(t):
    majority = compute_majority_labels(t)
    return [(m.mail_id, *t.margins(m), majority[t.verdicts(m)]) for m in t.test]


def fit_candidates(mails):
    """Fit each candidate model and return, by name, a function giving a mail's score, both margins and prediction."""
    examples = [(m.bag, m.label) for m in mails]
    log_odds = LogOddsModel((m.terms, m.label) for m in mails)
    bayes = NaiveBayesModel(examples)
    logistic = LogisticModel(examples)
    counts = Counter(
        (bayes.margin(bag) > 0, logistic.margin(bag) > 0, label)
        for bag, label in examples
    )

    def predict_stacked(m):
        nb_margin = bayes.margin(m.bag)
        lr_margin = logistic.margin(m.bag)
        return (
            None,
            nb_margin,
            lr_margin,
            int(
                counts[nb_margin > 0, lr_margin > 0, 1]
                > counts[nb_margin > 0, lr_margin > 0, 0]
            ),
        )

    return {
        "log_odds": lambda m: (
            score := log_odds.score(m.terms),
            None,
            None,
            int(score > 0),
        ),
        "naive_bayes": lambda m: (
            None,
            margin := bayes.margin(m.bag),
            None,
            int(margin > 0),
        ),
        "logistic": lambda m: (
            None,
            None,
            margin := logistic.margin(m.bag),
            int(margin > 0),
        ),
        "stack": predict_stacked,
    }


def predict_with_best_candidate(t, names):
    fitted = fit_candidates(labeled(t.train))
    dev = labeled(t.dev)
    correct = {name: sum(fitted[name](m)[-1] == m.label for m in dev) for name in names}
    best_name = max(names, key=correct.get)
    predict = fit_candidates(labeled(t.train + t.dev))[best_name]
    return (
        (m.mail_id, best_name, safe_divide(correct[best_name], len(dev)), *predict(m))
        for m in t.test
    )


@register_reference_query(
    "mail_id bigint, model string, dev_accuracy double, score double, bayes_margin double, logistic_margin double, "
    "prediction int"
)
def release_best_model(t):
    return predict_with_best_candidate(
        t, ["log_odds", "naive_bayes", "logistic", "stack"]
    )


@register_reference_query("mail_id bigint, flag int, strict_flag int")
def contact_flag(t):
    return [
        (m.mail_id, flag(m.text), flag(m.text, STRICT_CONTACT_PATTERN)) for m in t.dev
    ]


@register_reference_query("mail_id bigint, first_match string, text string")
def contact_rule_false_alarms(t):
    false_positives = (
        m for m in t.dev if m.label == 0 and flag(m.text, STRICT_CONTACT_PATTERN)
    )
    return [
        (m.mail_id, STRICT_CONTACT_PATTERN.search(m.text)[0], m.text)
        for m in false_positives
    ]


@register_reference_query("spam_hits bigint, hits bigint, hit_precision double")
def contact_rule_precision(t):
    labels = [m.label for m in labeled(t.dev) if flag(m.text, STRICT_CONTACT_PATTERN)]
    return [(sum(labels), len(labels), safe_divide(sum(labels), len(labels)))]


def count_classes(labels):
    counts = Counter(labels)
    return counts[1], counts[0]


@register_reference_query(
    "contact string, label int, spam_mails bigint, ham_mails bigint, mailboxes bigint"
)
def contact_reputation(t):
    mentions = [
        (contact, m)
        for m in labeled(t.train)
        for contact in set(CONTACT_PATTERN.findall(m.text or ""))
    ]
    for contact, group in group_by_key(mentions, lambda mention: mention[0]):
        labels = [m.label for _, m in group]
        yield contact, labels[-1], *count_classes(labels), len(
            {m.mailbox_id for _, m in group} - {None}
        )


@register_reference_query(
    "relay string, label int, last_mail_id bigint, spam_mails bigint, ham_mails bigint"
)
def ip_reputation_fit(t):
    relays = group_by_key(labeled(t.train), lambda m: m.relay)
    return [
        (r, mails[-1].label, mails[-1].mail_id, *count_classes(m.label for m in mails))
        for r, mails in relays
    ]


@register_reference_query("mail_id bigint, relay string, trust int")
def ip_reputation_vote(t):
    return [(m.mail_id, m.relay, t.trust(m)) for m in t.dev]


@register_reference_query("mail_id bigint, relay string, prediction int")
def ip_reputation_predict(t):
    return [(m.mail_id, m.relay, t.reputation.get(m.relay, -1)) for m in t.test]


@register_reference_query("mail_id bigint, relay string, basis string, prediction int")
def subnet_reputation_predict(t):
    def get_subnet(relay):
        return relay and relay.rpartition(".")[0]

    subnet_labels = get_latest_relay_labels(t.train, get_subnet)
    for m in t.test:
        options = (
            ("relay", t.reputation.get(m.relay)),
            ("subnet", subnet_labels.get(get_subnet(m.relay))),
            ("none", -1),
        )
        yield m.mail_id, m.relay, *next(
            option for option in options if option[1] is not None
        )


@register_reference_query(
    "correct bigint, hits bigint, mails bigint, hit_precision double"
)
def ip_rule_precision(t):
    hits = [
        t.reputation[m.relay] == m.label
        for m in labeled(t.dev)
        if m.relay in t.reputation
    ]
    return [
        (sum(hits), len(hits), len(labeled(t.dev)), safe_divide(sum(hits), len(hits)))
    ]


@register_reference_query("relay string, old_label int, label int, outcome string")
def ip_reputation_upsert(t):
    old = t.reputation
    new = get_latest_relay_labels(t.raw)
    yield from ((r, old[r], old[r], "untouched") for r in old.keys() - new.keys())
    yield from ((r, None, new[r], "inserted") for r in new.keys() - old.keys())
    yield from (
        (r, old[r], new[r], "confirmed" if old[r] == new[r] else "flipped")
        for r in old.keys() & new.keys()
    )


@register_reference_query("mail_id bigint, relay string, prediction int")
def stored_reputation_predict(t):
    stored = t.reputation | get_latest_relay_labels(t.raw)
    return [(m.mail_id, m.relay, stored.get(m.relay, -1)) for m in t.test]


@register_reference_query(
    "mail_id bigint, relay string, label int, earlier_mails bigint, prediction int"
)
def ip_reputation_backtest(t):
    history = {}
    for m in labeled(t.train):
        prior_labels = history.setdefault(m.relay, []) if m.relay else []
        yield m.mail_id, m.relay, m.label, len(prior_labels), (
            prior_labels[-1] if prior_labels else -1
        )
        prior_labels.append(m.label)


@register_reference_query(
    "mail_id bigint, label int, decided_by string, prediction int"
)
def rule_cascade(t):
    for m in t.dev:
        if t.trust(m):
            yield m.mail_id, m.label, "relay", int(t.trust(m) == -1)
        elif flag(m.text):
            yield m.mail_id, m.label, "contact", 1
        else:
            yield m.mail_id, m.label, "text", t.log_odds.judge(m.terms)[1]


@register_reference_query("kind string, node string, ring string, ring_size bigint")
def spam_rings(t):
    components = []
    for m in t.train:
        contacts = {
            ("contact", contact) for contact in CONTACT_PATTERN.findall(m.text or "")
        }
        if m.label == 1 and m.relay and contacts:
            nodes = contacts | {("relay", m.relay)}
            merged = nodes.union(
                *(component for component in components if component & nodes)
            )
            components = [
                component for component in components if not component & nodes
            ] + [merged]
    for component in components:
        component_id = min(node for kind, node in component if kind == "relay")
        yield from (
            (kind, node, component_id, len(component)) for kind, node in component
        )


def get_text_model_scorers(t):
    return {
        "log_odds": lambda m: t.log_odds.score(m.terms),
        "naive_bayes": lambda m: t.bayes.margin(m.bag),
        "logistic": lambda m: t.logistic.margin(m.bag),
    }.items()


ERROR_METRICS_SCHEMA = (
    "mails bigint, false_positives bigint, false_negatives bigint, accuracy double"
)


@register_reference_query(
    f"model string, split string, {ERROR_METRICS_SCHEMA}, fp_rate double, fn_rate double"
)
def accuracy_report(t):
    for (model, score), split in product(get_text_model_scorers(t), ("train", "dev")):
        yield model, split, *compute_error_metrics(
            (m.label, score(m) > 0) for m in labeled(getattr(t, split))
        )


@register_reference_query(
    f"mailbox_id bigint, {ERROR_METRICS_SCHEMA}, fp_rate double, fn_rate double"
)
def mailbox_error_rates(t):
    mailboxes = group_by_key(labeled(t.dev), lambda m: m.mailbox_id)
    return [
        (
            mailbox_id,
            *compute_error_metrics(
                (m.label, t.log_odds.score(m.terms) > 0) for m in mails
            ),
        )
        for mailbox_id, mails in mailboxes
    ]


@register_reference_query(
    "model string, spam_mails bigint, ham_mails bigint, auc double"
)
def model_auc(t):
    for model, score in get_text_model_scorers(t):
        ham, spam = (
            [round(score(m), 9) for m in t.dev if m.label == label] for label in (0, 1)
        )
        u_statistic = sum((s > h) + (s == h) / 2 for s in spam for h in ham)
        yield model, len(spam), len(ham), safe_divide(u_statistic, len(spam) * len(ham))


@register_reference_query(
    "milli_score bigint, spam_blocked bigint, ham_blocked bigint, recall double, block_precision double, chosen boolean"
)
def threshold_curve(t):
    scored = [
        (math.floor(1000 * t.log_odds.score(m.terms)), m.label) for m in labeled(t.dev)
    ]
    total_spam, total_ham = count_classes(label for _, label in scored)
    blocked = {
        threshold: count_classes(label for score, label in scored if score >= threshold)
        for threshold, _ in scored
    }
    chosen = min(
        (
            threshold
            for threshold, (_, ham) in blocked.items()
            if 100 * ham <= total_ham
        ),
        default=None,
    )
    return [
        (threshold, s, h, safe_divide(s, total_spam), s / (s + h), threshold == chosen)
        for threshold, (s, h) in blocked.items()
    ]


@register_reference_query(
    "score_bin bigint, mails bigint, spam_mails bigint, probability double"
)
def score_calibration(t):
    bins = group_by_key(labeled(t.dev), lambda m: math.floor(t.log_odds.score(m.terms)))
    pools = []

    def spam_rate(pool):
        return sum(row[2] for row in pool) / sum(row[1] for row in pool)

    for row in sorted(
        (score_bin, len(mails), sum(m.label for m in mails))
        for score_bin, mails in bins
    ):
        pools.append([row])
        while len(pools) > 1 and spam_rate(pools[-2]) > spam_rate(pools[-1]):
            pools[-2:] = [pools[-2] + pools[-1]]
    return [(*row, spam_rate(pool)) for pool in pools for row in pool]


@register_reference_query(
    "kind string, term_rank int, term string, mails bigint, blame double"
)
def error_terms(t):
    for kind, label, sign in (("false_positive", 0, 1), ("false_negative", 1, -1)):
        misclassified = [
            m for m in t.dev if m.label == label != t.log_odds.judge(m.terms)[1]
        ]
        doc_freqs = Counter(term for m in misclassified for term in m.terms)
        rows = [
            (term, n, sign * n * t.log_odds.llr(term)) for term, n in doc_freqs.items()
        ]
        rows = sorted(
            (row for row in rows if row[2] > 1e-6),
            key=lambda row: (-round(row[2], 6), row[0]),
        )
        yield from ((kind, rank, *row) for rank, row in enumerate(rows[:100], 1))


def evaluate_naive_bayes(model, held_out):
    correct = sum((model.margin(m.bag) > 0) == m.label for m in held_out)
    metrics = (
        (correct, safe_divide(correct, len(held_out)))
        if all(model.mails)
        else (None, None)
    )
    return len(model.features.ids), len(held_out), *metrics


@register_reference_query(
    "fold int, vocabulary_size bigint, mails bigint, correct bigint, accuracy double"
)
def cross_validate_naive_bayes(t):
    for fold, held_out in group_by_key(labeled(t.train), lambda m: m.mail_id % 5):
        train_examples = [
            (m.bag, m.label) for m in labeled(t.train) if m.mail_id % 5 != fold
        ]
        yield fold, *evaluate_naive_bayes(NaiveBayesModel(train_examples), held_out)


@register_reference_query(
    "min_count int, tf_mode string, vocabulary_size bigint, mails bigint, correct bigint, accuracy double"
)
def feature_settings_grid(t):
    for min_count, mode in product((1, 3, 10), ("count", "rate", "binary")):
        features = TfidfVectorizer([bag for bag, _ in t.examples], min_count)
        yield min_count, mode, *evaluate_naive_bayes(
            NaiveBayesModel(t.examples, features, mode), labeled(t.dev)
        )


@register_reference_query(
    f"floor_exponent int, weighted boolean, stop_words_removed boolean, {ERROR_METRICS_SCHEMA}"
)
def log_odds_settings_grid(t):
    for exponent, weighted, stop_words_removed in product(
        (-30, -5), (False, True), (False, True)
    ):
        train, dev = (
            [
                (m.terms if stop_words_removed else m.bag, m.label)
                for m in labeled(split)
            ]
            for split in (t.train, t.dev)
        )
        model = LogOddsModel(train, 10.0**exponent)
        yield exponent, weighted, stop_words_removed, *compute_error_metrics(
            (label, model.score(bag, weighted) > 0) for bag, label in dev
        )[:4]


@register_reference_query(
    "candidate int, step double, rounds int, log_loss double, accuracy double, best boolean"
)
def logistic_step_search(t):
    rows = []
    for candidate, step in enumerate((0.005, 0.05, 0.5), 1):
        model = LogisticModel(t.examples, step)
        dev = [(m.label, model.margin(m.bag)) for m in labeled(t.dev)]
        loss = safe_divide(
            sum(np.logaddexp(0, margin) - label * margin for label, margin in dev),
            len(dev),
        )
        rows.append(
            (
                candidate,
                step,
                model.iterations,
                loss,
                compute_error_metrics((label, margin > 0) for label, margin in dev)[3],
            )
        )
    best = min(rows, key=lambda row: row[3] or 0)
    return [(*row, row is best) for row in rows]


@register_reference_query(
    "message_id bigint, text string, label int, report_id bigint, reported_at timestamp, "
    "reports bigint, disputed boolean"
)
def merge_report_labels(t):
    for m, reports in group_by_key(t.reports, lambda report: report[0]):
        _, label, reported_at, report_id = reports[-1]
        yield m.message_id, m.text, label, report_id, reported_at, len(reports), len(
            {r[1] for r in reports}
        ) == 2


@register_reference_query(
    "message_id bigint, mailbox_id bigint, score double, prediction int, flag int, trust int"
)
def stream_score_feed(t):
    return [
        (
            m.message_id,
            m.mailbox_id,
            *t.log_odds.judge(m.terms),
            flag(m.text),
            t.trust(m),
        )
        for m in t.feed.values()
    ]


@register_reference_query(
    "message_id bigint, release int, score double, decided_by string, prediction int"
)
def stream_released_verdicts(t):
    for m in t.feed.values():
        score, text_prediction = t.log_odds.judge(m.terms)
        steps = (
            ("relay", t.reputation.get(m.relay)),
            ("contact", flag(m.text) or None),
            ("text", text_prediction),
        )
        yield m.message_id, 1, score, *next(
            step for step in steps if step[1] is not None
        )


@register_reference_query(
    "hour_start timestamp, messages bigint, contact_hits bigint, spam_relay_hits bigint, late_messages bigint"
)
def stream_hourly_rule_hits(t):
    def event_time(m):
        return m.sent_at or m.received_at

    for hour, mails in group_by_key(
        t.feed.values(),
        lambda m: event_time(m).replace(minute=0, second=0, microsecond=0),
    ):
        late_count = sum(
            m.received_at - event_time(m) > timedelta(hours=1) for m in mails
        )
        yield hour, len(mails), sum(flag(m.text) for m in mails), sum(
            t.trust(m) == -1 for m in mails
        ), late_count


@register_reference_query(
    "relay string, first_sent timestamp, last_sent timestamp, messages bigint, contact_hits bigint"
)
def stream_relay_bursts(t):
    sorted_mails = sorted(
        (m for m in t.feed.values() if m.sent_at), key=lambda m: m.sent_at
    )
    for relay, mails in group_by_key(sorted_mails, lambda m: m.relay):
        sessions = []
        for m in mails:
            if not sessions or m.sent_at - sessions[-1][-1].sent_at > timedelta(
                minutes=30
            ):
                sessions.append([])
            sessions[-1].append(m)
        yield from (
            (relay, s[0].sent_at, s[-1].sent_at, len(s), sum(flag(m.text) for m in s))
            for s in sessions
        )


@register_reference_query(
    "relay string, label int, reported_at timestamp, spam_reports bigint, ham_reports bigint"
)
def stream_ip_reputation(t):
    relays = group_by_key(t.reports, lambda report: report[0].relay)
    return [
        (relay, *reports[-1][1:3], *count_classes(r[1] for r in reports))
        for relay, reports in relays
    ]


@register_reference_query(
    "term string, spam_count bigint, ham_count bigint, spam_mails bigint, ham_mails bigint"
)
def stream_term_counts(t):
    latest_labels = {m: label for m, label, *_ in t.reports}
    return build_term_count_rows(
        LogOddsModel((m.terms, label) for m, label in latest_labels.items())
    )


@register_reference_query(
    "received_date date, messages bigint, judged bigint, "
    "false_positives bigint, false_negatives bigint, accuracy double"
)
def stream_report_accuracy(t):
    on_time_reports = (
        r
        for r in reversed(t.reports)
        if timedelta(0) <= r[2] - r[0].received_at <= timedelta(hours=24)
    )
    true_labels = {m: label for m, label, *_ in on_time_reports}
    for day, mails in group_by_key(t.feed.values(), lambda m: m.received_at.date()):
        yield day, len(mails), *compute_error_metrics(
            (true_labels[m], t.log_odds.score(m.terms) > 0)
            for m in mails
            if m in true_labels
        )[:4]


@register_reference_query(
    "message_id bigint, received_date date, learned_messages bigint, "
    "score double, prediction int, frozen_prediction int, label int"
)
def daily_retrain_backtest(t):
    latest_labels = {m: label for m, label, *_ in t.reports}
    for day, mails in group_by_key(t.feed.values(), lambda m: m.received_at.date()):
        known_labels = {
            m: label
            for m, label, reported_at, _ in t.reports
            if max(reported_at, m.received_at).date() < day
        }
        model = LogOddsModel(
            [(m.terms, m.label) for m in labeled(t.train)]
            + [(m.terms, y) for m, y in known_labels.items()]
        )
        for m in mails:
            yield m.message_id, day, len(known_labels), *model.judge(
                m.terms
            ), t.log_odds.judge(m.terms)[1], latest_labels.get(m)
