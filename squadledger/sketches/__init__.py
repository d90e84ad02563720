"""Sketch-based approximations for when exact computation is too expensive."""
