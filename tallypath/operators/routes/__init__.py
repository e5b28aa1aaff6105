"""Scoring, genetic search and optimization for open routes."""
