"""Kriging (Matheron, 1963) from samples on a mesh.

`local` solves one small system per neighbourhood or tile. `joint` runs a distributed solve of one
global system over all samples. Neither subsamples its input.
"""
