"""Prediction, forecasting and estimation models trained on booking data.

Per-venue and per-user model state stays in distributed tables. Only parameters whose count does not
grow with the data, such as coefficients and cluster centroids, are collected to the driver.
"""
