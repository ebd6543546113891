"""Imbalance-aware model training with MLlib, and scoring with saved models."""
