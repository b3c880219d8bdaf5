"""Analysis of guidance data: outlook history, announcements and their filings."""
