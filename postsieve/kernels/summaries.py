"""Map-side merging of user report summaries, since built-in streaming aggregations always require a shuffle."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def merge_by_message(batches):
    """Aggregate each batch of (message_id, latest, spam_reports, ham_reports) to one row per message."""
    for batch in batches:
        batch = batch.sort_by([("message_id", "ascending"), ("latest", "ascending")])
        run_ends = pc.run_end_encode(batch["message_id"]).run_ends.to_numpy()
        latest = {
            name: batch[name].take(run_ends - 1) for name in ("message_id", "latest")
        }
        cumsums = {
            name: np.cumsum(batch[name].to_numpy())[run_ends - 1]
            for name in ("spam_reports", "ham_reports")
        }
        yield pa.record_batch(
            latest
            | {name: np.diff(cumsum, prepend=0) for name, cumsum in cumsums.items()}
        )
