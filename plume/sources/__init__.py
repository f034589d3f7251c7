"""Readers of the study's inputs and writers of its outputs."""
