"""Tests of the accesslens library."""
