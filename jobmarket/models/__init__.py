"""Models that predict values the hand-written rules leave missing.

Each model assigns its rows a ``split`` and fits on ``train`` rows only, so performance on ``test``
rows estimates how reliable the predictions for ``unlabelled`` rows are.
"""
