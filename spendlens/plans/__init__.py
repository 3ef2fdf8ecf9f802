"""End-to-end report plans composed from the operators."""
