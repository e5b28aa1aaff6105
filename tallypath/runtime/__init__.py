"""Sessions, checkpoints and partition sizing: how jobs run, as opposed to what they compute."""
