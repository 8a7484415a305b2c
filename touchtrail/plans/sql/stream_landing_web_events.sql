-- A drained stream leaves what the batch load leaves.
SELECT * FROM {{landing_web_events}}
