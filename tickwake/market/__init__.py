"""Price series analysis around announcements."""
