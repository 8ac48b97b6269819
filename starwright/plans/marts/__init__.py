"""The serving layer: marts, snapshots and governed exports."""
