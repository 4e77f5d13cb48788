"""Building blocks for iterative jobs: checkpoints, partition sizing, ranking, message passing."""
