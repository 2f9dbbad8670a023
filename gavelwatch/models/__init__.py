"""Sequence scoring models, with their training and persistence.

Every model takes unscaled, unpadded sequences together with a scaler. Only model parameters, whose
size is fixed by the architecture, are collected from the executors.
"""
