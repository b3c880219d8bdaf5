-- uses: accepted_figures, event_windows, quarantine_metrics
SELECT (SELECT count(*) FROM guidance_events) AS events,
       (SELECT count(*) FROM accepted_figures) AS metrics,
       (SELECT count(*) FROM event_windows) AS windows,
       (SELECT count(*) FROM quarantine_metrics) AS skipped
