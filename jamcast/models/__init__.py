"""The congestion classifier: a voting ensemble of three MLlib models, and experiments that evaluate it."""
