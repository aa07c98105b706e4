"""Forecasting, segmentation and risk scoring models trained on postings and loans."""
