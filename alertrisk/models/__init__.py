"""Classifiers. Each ``fit_*`` takes labelled rows with ``features`` and ``sar_flag``, and returns a
model whose ``transform`` adds ``sar_prob``, the probability that an alert is reported.

Fitting scans the input many times, so pass a materialized DataFrame.
"""
