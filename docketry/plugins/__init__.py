"""Optional extractors and checks, registered through the same API as user-defined plugins."""
