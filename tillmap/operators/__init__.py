"""Generic distributed operators, independent of payment and territory logic."""
