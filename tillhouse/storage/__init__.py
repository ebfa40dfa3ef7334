"""Storage layer: declared warehouse tables and scratch space."""
