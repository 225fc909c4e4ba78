"""Multi-step jobs over stored tables. Each can be interrupted at any point and safely rerun."""
