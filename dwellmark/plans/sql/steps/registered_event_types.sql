-- uses: clean_events
-- Holds for a dimension that has the standard types already.
SELECT event_type_code, event_group, description FROM dim_event_types
UNION
SELECT event_type, if(event_type = 'view', 'consumption', 'other'), 'Auto-registered event type: ' || event_type
FROM clean_events ANTI JOIN dim_event_types ON event_type = event_type_code
