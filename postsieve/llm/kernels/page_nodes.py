"""Compute features and labels for DOM nodes, and select a consistent set of content nodes from their scores."""

import numpy as np

from postsieve.llm.kernels.arrays import sizes_to_offsets, changes
from postsieve.llm.kernels.dom import HINT_FLAGS, KIND_IDS


class _TreeAggregator:
    """Vectorised subtree and ancestor queries over all nodes of a forest."""

    def __init__(self, forest):
        self.parent = forest.columns["parent"]
        self.end = forest.columns["end"]
        self.nodes = np.arange(len(self.parent))
        self.root = np.repeat(
            forest.roots, np.diff(forest.roots, append=len(self.nodes))
        )

    def below(self, values):
        """Sum `values` over each node's subtree."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, flags):
        """Count each node's flagged ancestors, including the node itself."""
        return np.cumsum(flags - np.bincount(self.end, flags, len(flags) + 1)[:-1])

    def nearest(self, flags):
        """Return each node's nearest flagged ancestor (including itself), falling back to its root."""
        ancestors = np.where(flags, self.nodes, self.parent)
        while (ancestors[ancestors] != ancestors).any():
            ancestors = ancestors[ancestors]
        return ancestors

    def largest(self, values, groups):
        group_max = np.zeros(len(values), values.dtype)
        np.maximum.at(group_max, groups, values)
        return group_max[groups]

    def last_on_page(self, flags):
        return self.largest(np.where(flags, self.nodes, self.root), self.root)

    def relation(self, target):
        """Return whether each node contains the target, is inside it, or otherwise precedes (-1) or follows (1) it."""
        contains = (self.nodes <= target) & (target < self.end)
        within = (target <= self.nodes) & (self.nodes < self.end[target])
        return contains, within, np.sign(self.nodes - target) * ~(contains | within)


def _safe_ratio(numerator, denominator):
    return numerator / np.maximum(denominator, 1)


def _is_topic_id(forest, tree, link_density, is_repeated):
    """Flag nodes whose ambiguous id marks body text (few links, no forms or posts) that continues an article."""
    parent, kind, hints, ambiguous_hints = (
        forest.columns[name] for name in ("parent", "kind", "hints", "doubtful_hints")
    )
    is_post = (
        is_repeated
        & (kind != KIND_IDS["table"])
        & (tree.below(kind == KIND_IDS["heading"]) == 0)
    )
    is_post |= (kind == KIND_IDS["article"]) | (
        (hints | ambiguous_hints) & HINT_FLAGS["comments"] > 0
    )
    is_body_text = (link_density < 0.5) & (
        tree.below(is_post + forest.columns["controls"]) == 0
    )

    has_text_child = (
        np.bincount(parent[kind <= KIND_IDS["heading"]], minlength=len(parent)) > 0
    )
    in_content = (tree.above(kind == KIND_IDS["article"]) > 0) | (
        has_text_child | (hints == HINT_FLAGS["content"])
    )[parent]
    return (
        (ambiguous_hints > HINT_FLAGS["content"])
        & is_body_text
        & (in_content | (forest.columns["is_slug"] > 0))
    )


def compute_node_features(forest):
    """Return one row per node, with features of the node itself, its subtree, ancestors, siblings and page."""
    (
        parent,
        end,
        depth,
        kind,
        hints,
        signature,
        chars,
        link_chars,
        controls,
        ambiguous_hints,
        is_slug,
    ) = forest.columns.values()
    tree = _TreeAggregator(forest)
    is_kind = {name: kind == kind_id for name, kind_id in KIND_IDS.items()}
    subtree_sum = tree.below
    count_ancestors = tree.above
    root = tree.root

    prose_chars = chars - link_chars
    subtree_chars = subtree_sum(chars)
    subtree_prose = subtree_sum(prose_chars)
    n_runs = subtree_sum(is_kind["text"])
    link_density = 1 - _safe_ratio(subtree_prose, subtree_chars)
    has_copyright = np.isin(
        tree.nodes, [node for node, text in forest.texts.items() if "©" in text]
    )
    _, group_ids, group_sizes = np.unique(
        parent * (signature.max() + 1) + signature,
        return_inverse=True,
        return_counts=True,
    )
    n_similar = group_sizes[group_ids]

    has_topic_id = _is_topic_id(
        forest, tree, link_density, is_repeated=(n_similar > 1) & (n_runs > 1)
    )
    hints = hints | ambiguous_hints * ~has_topic_id

    # Regardless of class or id, a node is a wrapper if it contains <main>, or a title and over a third of the page's prose.
    is_title = is_kind["title"] & (link_density < 0.5)
    is_wrapper = (subtree_sum(is_kind["main"]) > 0) | (subtree_sum(is_title) > 0) & (
        3 * subtree_prose > subtree_prose[root]
    )
    has_role = {
        name: (hints & bit > 0) & ((name == "content") | ~is_wrapper)
        for name, bit in HINT_FLAGS.items()
    }
    has_role = {
        name: flags | is_kind.get(name, False) for name, flags in has_role.items()
    }
    has_role["comments"] |= has_role.pop("reactions")
    inside = {name: count_ancestors(flags) > 0 for name, flags in has_role.items()}
    is_boilerplate = (
        has_role["aside"]
        | has_role["footer"]
        | has_role["notice"]
        | has_role["comments"]
    )
    is_clean = count_ancestors(is_boilerplate) == 0
    article_depth = count_ancestors(is_kind["article"])

    # `container` is a node's nearest enclosing container, and `wide_container` the nearest with multiple text runs.
    # For each, the page's top candidate is the one with the most weighted prose. `story` is the headline's section.
    container, wide_container = (
        tree.nearest((kind > KIND_IDS["table"]) & ~has_topic_id & (n_runs >= n))
        for n in (1, 2)
    )
    weights = np.where(
        is_clean & (~inside["header"] | (article_depth > 0)),
        1 + 4 * (article_depth > 0),
        0.01,
    )
    page, candidates = [], []
    for containers in (container, wide_container):
        scores = np.bincount(containers, prose_chars * weights, len(containers))
        max_score = tree.largest(scores, root)
        candidate = tree.last_on_page(scores == max_score)
        signature_match = (signature[containers] == signature[candidate]) * (
            1 + signature[candidate] % 2
        )
        page += [
            _safe_ratio(scores[containers], max_score),
            containers == candidate,
            signature_match,
            *tree.relation(candidate),
        ]
        candidates.append(candidate)
    headline = tree.last_on_page(is_title & is_clean)
    story = tree.last_on_page(
        tree.relation(headline)[0] & (subtree_prose > 2 * subtree_prose[headline])
    )
    clean_prose = subtree_sum(prose_chars * is_clean)
    n_articles = subtree_sum(is_kind["article"] & is_clean)
    page += [
        *tree.relation(story),
        container == story,
        wide_container == story,
        story == root,
        headline > root,
    ]
    page += [
        tree.relation(parent[candidates[0]])[1],
        candidates[0] == candidates[1],
        candidates[1] == root,
        n_articles[root],
    ]
    page += [
        _safe_ratio(subtree_prose, subtree_prose[root]),
        _safe_ratio(clean_prose, clean_prose[root]),
        subtree_sum(is_kind["main"])[root],
    ]

    excludes_candidate = ~tree.relation(candidates[0])[0]
    intrinsic = [
        kind,
        kind[parent],
        kind[container],
        np.minimum(depth, 12),
        is_boilerplate,
        *has_role.values(),
    ]
    subtree = [
        np.minimum(subtree_chars, 2000),
        link_density,
        _safe_ratio(subtree_prose, end - tree.nodes),
        _safe_ratio(subtree_chars, n_runs),
    ]
    subtree += [
        np.minimum(n_runs, 20),
        subtree_sum(controls),
        _safe_ratio(clean_prose, subtree_prose),
        subtree_sum(is_title & is_clean) > 0,
    ]
    subtree += [
        n_articles > 0,
        subtree_sum(has_role["content"] & is_clean) > 0,
        _safe_ratio(subtree_sum(chars * has_copyright), subtree_chars),
    ]
    subtree += [
        _safe_ratio(
            subtree_sum(prose_chars * is_kind["paragraph"][parent]), subtree_prose
        )
    ]
    context = [
        *inside.values(),
        is_clean,
        article_depth,
        count_ancestors(is_kind["main"]),
        count_ancestors(is_kind["form"] & excludes_candidate),
    ]
    context += [
        count_ancestors(is_boilerplate & excludes_candidate),
        count_ancestors((n_similar > 1) & (n_runs > 1) & excludes_candidate),
        count_ancestors(is_kind["table"]) > 0,
    ]
    context += [
        link_density[parent],
        link_density[container],
        link_density[wide_container],
        subtree_sum(controls)[container],
    ]
    context += [
        has_topic_id,
        count_ancestors(has_topic_id),
        count_ancestors(is_slug),
        count_ancestors(has_topic_id & (is_slug == 0) & (n_similar == 1)),
    ]
    siblings = [
        np.minimum(np.bincount(parent)[parent], 12),
        np.minimum(n_similar, 12),
        n_similar[container],
        n_similar * (signature % 2),
    ]
    siblings += [
        _safe_ratio(subtree_prose, subtree_prose[parent]),
        _safe_ratio(subtree_prose, tree.largest(subtree_prose, parent)),
    ]
    prose_offsets = sizes_to_offsets(prose_chars * is_clean)
    surrounding_prose = (
        prose_offsets[:-1] - prose_offsets[wide_container],
        prose_offsets[end[wide_container]] - prose_offsets[end],
    )
    siblings += [
        np.minimum(side, 2000)
        for side in (*surrounding_prose, np.minimum(*surrounding_prose))
    ]
    return np.column_stack(
        [
            np.asarray(column, np.float32)
            for column in intrinsic + subtree + context + siblings + page
        ]
    )


def compute_node_labels(forest, main_texts):
    """Label nodes that contain part of their page's main text as positive. Longer text runs are matched first."""
    is_main = np.zeros(len(forest.columns["end"]), bool)
    end = forest.columns["end"]
    for root, main_text in zip(forest.roots, main_texts):
        unmatched_text = f" {' '.join((main_text or '').split())} "
        runs = [node for node in range(root, end[root]) if node in forest.texts]
        for node in sorted(runs, key=lambda run: -len(forest.texts[run])):
            before, found, after = unmatched_text.partition(f" {forest.texts[node]} ")
            if found:
                is_main[node], unmatched_text = True, f"{before} \n {after}"
    return _TreeAggregator(forest).below(is_main) > 0


def has_text(forest):
    return _TreeAggregator(forest).below(forest.columns["chars"]) > 0


def select_content_nodes(parents, is_text, logits):
    """Return the most likely node mask in which selected nodes have a selected parent, and elements a selected child.

    The bottom-up pass computes the maximum sum of logits in each node's subtree, assuming the node is selected. The
    top-down pass selects each selected element's best child, plus any other child with a positive score. A root is
    its own parent.
    """
    parents = parents.tolist()
    is_text = is_text.tolist()
    scores = logits.tolist()
    positive_sum = [0.0] * len(scores)
    best_score = [-np.inf] * len(scores)
    best_child = [-1] * len(scores)
    for node in reversed(range(len(scores))):
        if not is_text[node]:
            scores[node] += positive_sum[node] or best_score[node]
        parent, score = parents[node], scores[node]
        if parent != node:
            positive_sum[parent] += max(score, 0.0)
            if score > best_score[parent]:
                best_score[parent], best_child[parent] = score, node
    selected = [score > 0 for score in scores]
    for node, parent in enumerate(parents):
        selected[node] = selected[parent] and (
            selected[node] or best_child[parent] == node
        )
    return np.array(selected, bool)


def extract_main_texts(forest, model):
    """Return each page's selected text runs, joined in document order."""
    is_text = forest.columns["kind"] == KIND_IDS["text"]
    non_empty = has_text(forest)
    logits = np.zeros(len(is_text))
    logits[non_empty] = model.logits(compute_node_features(forest)[non_empty])
    runs = np.flatnonzero(
        select_content_nodes(forest.columns["parent"], is_text, logits) & is_text
    )
    pages = np.searchsorted(forest.roots, runs, "right") - 1
    texts = [""] * len(forest.roots)
    page_starts = np.flatnonzero(changes(pages))
    for page, page_runs in zip(pages[page_starts], np.split(runs, page_starts[1:])):
        texts[page] = " ".join(forest.texts[run] for run in page_runs.tolist())
    return texts
