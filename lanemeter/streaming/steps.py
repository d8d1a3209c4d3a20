"""Part numbering for outputs that are written both during and between micro-batches."""

_STEPS_PER_BATCH = 1_000_000


def get_batch_step(batch_id: int) -> int:
    """Return a batch's part number, leaving a gap after it for writes between batches."""
    return (batch_id + 1) * _STEPS_PER_BATCH


def is_batch_step(step: int) -> bool:
    """Return whether the part number belongs to a micro-batch."""
    return step % _STEPS_PER_BATCH == 0
