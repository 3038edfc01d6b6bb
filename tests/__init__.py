"""Test suite for frostbay."""
