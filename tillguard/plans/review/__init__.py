"""Cases, review decisions and customer notifications."""
