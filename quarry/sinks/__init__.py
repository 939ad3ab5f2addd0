"""Writers that replace only what they own, and read back what they wrote."""
