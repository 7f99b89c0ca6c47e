WITH {{file_states}}
FROM file_changes
